"""Approximate nearest neighbours by counting collisions of single projections.

Each vector is projected on a few dozen random lines, and the projections on each
line are sorted. Around a query's own projections, windows open in all sorted
arrays at once and widen by a fixed factor (virtual rehashing). A vector that lies
in enough of the windows is verified with the exact cosine; widening stops when
these make up a given share of the different vectors, and many times the neighbours
asked for, or when no vector is left. A share of one in ten finds over nine in ten of
the true neighbours even among vectors without any clusters, the hardest case.

Vectors are dealt into blocks of bounded size, and every block of queries meets
every block of vectors once. Nothing is gathered on the driver.

Defined cases: vectors that are null, empty, zero or hold null or non-finite numbers
take no part; vectors of different length are never compared; ties go to the smaller
id; a query with fewer candidates than asked for gets them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import read


class ProjectionIndex:
    """Sorted projections of one block of vectors of unit length."""

    def __init__(self, unit: np.ndarray, lines: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((unit.shape[1], lines)).astype(np.float32)
        values = unit.astype(np.float32) @ self.lines
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(values, axis=0).T.copy()
        # Equal vectors have one number; adding zero gives zeros one sign.
        self.number, different = pd.factorize(np.array([v.tobytes() for v in unit.astype(np.float32) + 0], object))
        self.different = len(different)

    def candidates(self, unit: np.ndarray, share: float, fewest: int, collisions: float = 0.8, start: float = 0.6,
                   factor: float = 1.25) -> Iterator[np.ndarray]:
        """For each query, the vectors that share at least ``collisions`` of its
        windows, at the first width that gives ``share`` of the block's different
        vectors and at least ``fewest``, not counting the query; else the whole block."""
        count, size = self.order.shape
        least, wanted = math.ceil(collisions * count), max(fewest, math.ceil(share * self.different)) + 1
        for centre in unit.astype(np.float32) @ self.lines:
            half, shared = start, np.zeros(size, np.int64)
            low = high = [np.searchsorted(v, c) for v, c in zip(self.sorted, centre)]
            while True:
                # Each widening counts only the vectors that it adds.
                lower = [np.searchsorted(v, c - half) for v, c in zip(self.sorted, centre)]
                upper = [np.searchsorted(v, c + half, "right") for v, c in zip(self.sorted, centre)]
                added = [o[i:j] for o, a, b in zip(self.order, zip(lower, low), zip(high, upper))
                         for i, j in (a, b)]
                shared += np.bincount(np.concatenate(added), minlength=size)
                low, high = lower, upper
                found = np.flatnonzero(shared >= least)
                if (len(found) >= wanted and len(np.unique(self.number[found])) >= wanted
                        or max(low) == 0 and min(high) == size):
                    yield found
                    break
                half *= factor


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, share: float = 0.1, lines: int = 64,
            block_rows: int = 16_384, query_rows: int = 4_096, seed: int = 42) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest
    vectors found for each row of ``vectors`` that ``is_query`` selects."""
    x = F.col("embedding").cast("array<double>")
    usable = vectors.where(is_query.isNotNull()).select("vec_id", x.alias("v"), is_query.alias("q")).where(
        F.exists("v", lambda a: a != 0) & F.forall("v", lambda a: a.isNotNull() & ~F.isnan(a)
                                                   & (F.abs(a) != float("inf"))))
    count = usable.agg(F.count("*"), F.count_if("q")).first()
    blocks, parts = max(1, math.ceil(count[0] / block_rows)), max(1, math.ceil(count[1] / query_rows))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return rows.select("vec_id", "v", F.size("v").alias("width"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            ids, rows = block.vec_id.to_numpy(), _unit(np.stack(block.v))
            asked = _unit(np.stack(queries.v))
            index = ProjectionIndex(rows, lines, seed)
            for query, q, found in zip(queries.vec_id, asked, index.candidates(asked, share, 40 * k)):
                found = found[ids[found] != query]
                scores = (rows[found] * q).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:k]
                out += zip([query] * len(best), ids[found][best], scores[best])
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["width", "part", "block"]
    found = (dealt(usable.where("q"), "part", parts, "block", blocks).groupBy(*keys)
             .cogroup(dealt(usable, "block", blocks, "part", parts).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, to judge an embedding model."""
    return nearest(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)

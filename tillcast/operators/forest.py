"""Regression forests over one-hot slots, without a matrix of slots.

A split sends one level of a category, or all values up to a cut of a number, to the
left. Rows keep one code per column, whatever the number of levels. All trees grow one
depth at a time: tasks sum weight and label of the rows that each possible split would
send left, Spark adds these sums up and keeps the best split of each node. Only these
splits, the model itself, reach the driver.

Every tree sees each row as often as a draw from its content tells, and every node
chooses from its own third of the slots. A tree therefore doesn't depend on
partitioning, and its upper part is the same however deep it grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.encoding import OneHotLayout, coded_rows

BINS = 32
ROWS_PER_TASK = 500_000
SUMS = "tree int, node long, col int, cut int, n double, total double"
#: Chances of at most 0, 1, 2, ... draws of a row in a sample as large as the table.
DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


@dataclass(frozen=True)
class Split:
    """The rows of a node (their weight and label total) and the best way to part them."""
    n: float
    total: float
    col: int = -1
    cut: int = -1
    gain: float = 0.0


@dataclass
class OneHotForest:
    """Trees as splits by node number: the root is 1, the children of ``i`` are 2i and 2i + 1."""
    layout: OneHotLayout
    cuts: list[list[float]]
    slots: list[int]
    trees: list[dict[int, Split]] = field(default_factory=list)

    def importances(self) -> list[float]:
        """Each slot's share of the impurity that the trees remove, all trees counting alike."""
        cats = len(self.layout.columns)
        first = np.concatenate([[0], np.cumsum(self.slots[:cats])]).astype(int)
        scores = np.zeros(first[cats] + len(self.layout.numerics))
        for tree in self.trees:
            whole = sum(s.gain for s in tree.values())
            for s in tree.values():
                if s.col >= 0:
                    scores[first[s.col] + s.cut if s.col < cats else first[cats] + s.col - cats] += s.gain / whole
        return (scores / (scores.sum() or 1.0)).tolist()

    def _sql(self, tree: dict[int, Split], node: int, depth: int) -> str:
        s = tree[node]
        if s.col < 0 or depth == 0:
            return f"{s.total / s.n!r}D"
        cats = len(self.layout.columns)
        if s.col < cats:  # as bytes, so that no character of a level has a meaning in SQL
            test = f"`__txt_{s.col}` = CAST(X'{self.layout.labels[s.col][s.cut].encode().hex()}' AS STRING)"
        else:
            test = f"`__num_{s.col - cats}` <= {self.cuts[s.col - cats][s.cut]!r}D"
        return f"CASE WHEN {test} THEN {self._sql(tree, 2 * node, depth - 1)} ELSE {self._sql(tree, 2 * node + 1, depth - 1)} END"

    def model(self, depth: int) -> SQLTransformer:
        """A stage that adds ``prediction``, the mean of all trees down to ``depth``.
        Unseen and null levels are no level of any split.

        The trees stand in an array. As terms of one sum they would be compiled into a single
        method, longer than the JVM turns into machine code."""
        columns = [f"CAST(`{c}` AS STRING) AS `__txt_{i}`" for i, c in enumerate(self.layout.columns)]
        columns += [f"CAST(`{c}` AS DOUBLE) AS `__num_{i}`" for i, c in enumerate(self.layout.numerics)]
        trees = ", ".join(self._sql(t, 1, depth) for t in self.trees)
        return SQLTransformer(statement=f"SELECT *, aggregate(array({trees}), 0D, (a, t) -> a + t) / {len(self.trees)}D AS prediction "
                                        f"FROM (SELECT *, {', '.join(columns)} FROM __THIS__)")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, the same for the same ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(row: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often ``tree`` sees each row."""
    draw = _mixed(row.view(np.uint64) + np.uint64((seed + tree) * 0x9E3779B97F4A7C15 % 2 ** 64))
    return np.searchsorted(DRAWS, (draw >> np.uint64(11)) / 2.0 ** 53).astype(float)


def _chosen(seed: int, tree: int, node: np.ndarray, slot: np.ndarray, slots: int) -> np.ndarray:
    """Whether each ``slot`` is in the third that its node may split on, one slot at least."""
    own = _mixed(node.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(seed + tree))
    slot = slot.astype(np.uint64)
    return (_mixed(own + slot) % np.uint64(3) == 0) | (own % np.uint64(slots) == slot)


def _grouped(key: np.ndarray, size: int, weight: np.ndarray, label: np.ndarray):
    """Distinct keys below ``size`` with their sums of weight and weighted label."""
    if size > 4 * len(key):
        found, key = np.unique(key, return_inverse=True)
        return found, np.bincount(key, weight), np.bincount(key, weight * label)
    n, total = np.bincount(key, weight, size), np.bincount(key, weight * label, size)
    found = np.flatnonzero(n)
    return found, n[found], total[found]


def _batch(tree: int, node, col: int, cut, n, total) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(n), tree, np.int32)), pa.array(np.asarray(node, np.int64)),
                            pa.array(np.full(len(n), col, np.int32)), pa.array(np.asarray(cut, np.int32)),
                            pa.array(n), pa.array(total)], names=["tree", "node", "col", "cut", "n", "total"])


def _root_sums(trees: int, seed: int):
    """Sums of the rows that each tree sees."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((trees, 2))
        for b in batches:
            row, label = (b.column(c).to_numpy() for c in ("row", "label"))
            for t in range(trees):
                weight = _weights(row, seed, t)
                found[t] += weight.sum(), weight @ label
        for t, (n, total) in enumerate(found):
            yield _batch(t, [1], -1, [-1], np.array([n]), np.array([total]))

    return sums


def _left_sums(forest: OneHotForest, depth: int, seed: int):
    """Sums of the rows that each possible split of the nodes at ``depth`` sends left."""
    cats, slots, cuts, trees = len(forest.layout.columns), forest.slots, forest.cuts, len(forest.trees)
    first = np.concatenate([[0], np.cumsum(slots[:cats])]).astype(np.int64)
    split_col, split_cut = np.full((trees, 2 << depth), -1), np.full((trees, 2 << depth), -1)
    for t, tree in enumerate(forest.trees):
        for node, s in tree.items():
            split_col[t, node], split_cut[t, node] = s.col, s.cut

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        row, label = (table[c].to_numpy() for c in ("row", "label"))
        codes = np.stack([table[f"c{j}"].to_numpy() for j in range(cats)] + [
            np.searchsorted(c, table[f"x{j}"].to_numpy()).astype(np.int32) for j, c in enumerate(cuts)])
        for t in range(trees):
            weight = _weights(row, seed, t)
            at = np.flatnonzero(weight)
            node = np.ones(len(at), np.int64)
            for _ in range(depth):
                inner = split_col[t, node] >= 0
                node, at = node[inner], at[inner]
                col, cut = split_col[t, node], split_cut[t, node]
                code = codes[col, at]
                node = 2 * node + np.where(col < cats, code != cut, code > cut)
            weight, y, place = weight[at], label[at], node - (1 << depth)
            for j, size in enumerate(slots):
                if not size or not len(at):
                    continue
                code = codes[j, at]
                if j < cats:
                    has = code < size
                    key, n, total = _grouped(place[has] * size + code[has], size << depth, weight[has], y[has])
                    slot = first[j] + key % size
                else:  # running totals over the bins: all values up to each cut
                    bins = place * (size + 1) + code
                    n, total = (np.bincount(bins, w, (size + 1) << depth).reshape(-1, size + 1).cumsum(1)[:, :-1].ravel()
                                for w in (weight, weight * y))
                    key = np.flatnonzero(n)
                    n, total, slot = n[key], total[key], np.full(len(key), first[cats] + j - cats)
                node_of = key // size + (1 << depth)
                may = _chosen(seed, t, node_of, slot, first[cats] + len(cuts))
                yield _batch(t, node_of[may], j, (key % size)[may], n[may], total[may])

    return sums


def fit_one_hot_forest(rows: DataFrame, cats: Sequence[str], nums: Sequence[str], label: str, trees: int, depth: int,
                       seed: int, unknown_level: bool = False) -> OneHotForest:
    """Grow ``trees`` trees to ``depth`` on all of ``rows``. With ``unknown_level`` the last
    level of a category has a slot as well, so only unseen and null levels have none."""
    places = [i / BINS for i in range(1, BINS)]
    found = rows.agg(F.count("*").alias("n"), *[F.percentile_approx(F.col(c).cast("double"), places, 10_000).alias(f"x{j}")
                                                for j, c in enumerate(nums)]).first()
    if not found["n"]:
        raise ValueError("a forest needs at least one row to learn from")
    cuts = [sorted(set(found[f"x{j}"])) for j in range(len(nums))]
    coded, layout = coded_rows(rows, cats, nums, label)
    slots = [len(levels) - (not unknown_level) for levels in layout.labels] + [len(c) for c in cuts]
    forest = OneHotForest(layout, cuts, slots)
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-found["n"] // ROWS_PER_TASK))
    coded = coded.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roots = coded.mapInArrow(_root_sums(trees, seed), SUMS).groupBy("tree").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        forest.trees = [{1: Split(r["n"], r["total"])} for r in roots.orderBy("tree").collect() if r["n"]]
        for level in range(depth):
            nodes = [(t, i, s.n, s.total) for t, tree in enumerate(forest.trees) for i, s in tree.items() if i >> level]
            # One row for each node, so they always fit a broadcast.
            whole = F.broadcast(spark.createDataFrame(nodes, "tree int, node long, all_n double, all_total double"))
            left = coded.mapInArrow(_left_sums(forest, level, seed), SUMS).groupBy("tree", "node", "col", "cut").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"))
            gain = F.expr("total * total / n + (all_total - total) * (all_total - total) / (all_n - n) - all_total * all_total / all_n")
            best = (left.join(whole, ["tree", "node"]).where("n < all_n").withColumn("gain", gain).where("gain > 0")
                    .groupBy("tree", "node").agg(F.max_by(F.struct("col", "cut", "n", "total", "gain"),
                                                          F.struct("gain", -F.col("col"), -F.col("cut"))).alias("s")).collect())
            for r in best:
                tree, i, s = forest.trees[r["tree"]], r["node"], r["s"]
                n, total = tree[i].n, tree[i].total
                tree[i] = Split(n, total, s["col"], s["cut"], s["gain"])
                tree[2 * i], tree[2 * i + 1] = Split(s["n"], s["total"]), Split(n - s["n"], total - s["total"])
            if not best:
                break
        return forest
    finally:
        coded.unpersist()

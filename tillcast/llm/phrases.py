"""Phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting. The documents are dealt into
shards, which are scanned in a cycle. Words are counted from the start; a longer
phrase joins the count as soon as both phrases that it extends by a word have proved
frequent, in the middle of a cycle if need be, and leaves it after one full cycle.
So phrases of all lengths are counted in the same scans, each over all documents
exactly once.

A phrase proves frequent when one shard holds its share of the threshold. A phrase
that reaches the threshold in a cycle does so in some shard, so none is missed, and
no running totals of rare phrases are kept. What has proved frequent is noted in a
table of fixed size, indexed by hash; phrases that share a place in it are counted
sooner than need be, or in vain, but never missed or counted twice.

Defined cases: a null text is empty; a null language is named ``und``; repeated rows
count each time; texts of any length are read whole; an empty table gives no phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.llm.common import read, staged
from tillcast.llm.word_runs import PlaceSet, WordRun, byte_kinds, groups, hashes, split_words, text_runs

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
NEVER = 255
COUNTS = "lang string, phrase string, size int, slot long, n long"


def phrases_of(run: WordRun, seed: int, since: np.ndarray, step: int, shards: int, longest: int
               ) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """Phrases of a run that are counted in this step: texts, words in each, places, counts.

    ``since`` has, for each place, the step from which phrases longer than its own count.
    """
    words, last_hash = run.distinct.cast(pa.large_string()), hashes(run.distinct, seed)
    texts, marks, start = words, last_hash, np.zeros(len(words), np.int64)
    at = run.codes  # for each word, which of ``texts`` starts there; -1: none that counts yet
    places = (marks % np.uint64(len(since))).astype(np.int64)
    if step < shards:
        yield texts, 1, places, np.bincount(at, minlength=len(texts))
    for size in range(2, longest + 1):
        ready = np.maximum(start, since[places])
        begins = (at[:-1] >= 0) & (at[1:] >= 0)
        if size == 2:
            begins &= ~run.fresh[1:len(at)]
        begins = np.flatnonzero(begins)
        first = np.maximum(ready[at[begins]], ready[at[begins + 1]])
        known = first <= step if size < longest else (first <= step) & (step < first + shards)
        begins, first = begins[known], first[known]
        left, last = at[begins], run.codes[begins + size - 1]
        _, one, which, n = np.unique(left * len(words) + last, return_index=True, return_inverse=True, return_counts=True)
        left, last, start = left[one], last[one], first[one]
        texts = pc.binary_join_element_wise(texts.take(pa.array(left)), words.take(pa.array(last)), pa.scalar(" ", pa.large_string()))
        marks = marks[left] * np.uint64(0x9E3779B97F4A7C15) + last_hash[last]
        places = (marks % np.uint64(len(since))).astype(np.int64)
        counted = step < start + shards
        yield texts.filter(pa.array(counted)), size, places[counted], n[counted]
        at = np.full(max(len(at) - 1, 0), -1)
        at[begins] = which


def count_phrases(docs: DataFrame, longest: int, threshold: int, shards: int = 3, slots: int = 1 << 24
                  ) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``lang``, ``phrase``, ``size`` (its words) and ``n`` of every phrase of
    up to ``longest`` words found ``threshold`` times or more in its language, single words
    included; and ``lang`` and ``words``, how many words the language has in all."""
    sc = docs.sparkSession.sparkContext
    arrow = to_arrow_schema(T._parse_datatype_string(COUNTS))
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    share = -(-threshold // shards)
    since, parts, step, begun = np.full(slots, NEVER, np.uint8), [], 0, 0
    while step < begun + shards:
        table = sc.broadcast(since)

        def scan(batches: Iterator[pa.RecordBatch], step=step, table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (lang,), those in groups(batch.column(0)):
                    for _, texts in text_runs(batch.column(1).take(those), 8 << 20):
                        for found, size, places, n in phrases_of(split_words(texts, KINDS), zlib.crc32(lang.encode()),
                                                                 table.value, step, shards, longest):
                            for i in range(0, len(found), 100_000):
                                part = found[i:i + 100_000].cast(pa.string())
                                k = len(part)
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array([lang] * k, pa.string()), part, pa.array(np.full(k, size, np.int32)),
                                     pa.array(places[i:i + k]), pa.array(n[i:i + k])], schema=arrow)

        shard = rows.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
        part = staged(shard.mapInArrow(scan, COUNTS).groupBy("lang", "phrase", "size", "slot").agg(F.sum("n").alias("n")))
        parts.append(part)
        frequent = part.where((F.col("size") < longest) & (F.col("n") >= share))
        new = PlaceSet.of(frequent, slots).all() & (since == NEVER)
        table.destroy()
        step += 1
        if new.any():
            since[new], begun = step, step
    found = reduce(DataFrame.unionAll, parts)
    counts = found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
    return staged(counts), found.where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))


def _part(first: F.Column, size: F.Column) -> F.Column:
    """``size`` words of a phrase from word number ``first`` on (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, absorbed_percent: int = 50,
                 top: int = 2000, shards: int = 3) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their words keep together.

    A phrase found ``a`` times and cut into parts found ``l`` and ``r`` times scores
    a*a / (l*r) in millionths, by its weakest cut. Phrases that mostly occur inside a
    longer one, in ``absorbed_percent`` of their places or more, are left out.
    """
    counts, totals = count_phrases(docs, longest, threshold, shards)
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    cuts = (cuts.withColumn("_left", _part(F.lit(1), F.col("k")))
            .withColumn("_right", _part(F.col("k") + 1, F.col("size") - F.col("k")))
            .join(left, ["lang", "_left"]).join(right, ["lang", "_right"]))
    score = F.expr("1000000 * cast(a as decimal(19)) * cast(a as decimal(19)) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 tightest phrases of two or three words in each language."""
    return collocations(read(spark, source_dir, "documents"))

"""How the vocabularies of a language's sources differ.

Only terms found in enough documents of a language are compared. They are found by
refining prefixes: the documents that hold each short byte prefix are counted,
prefixes of too few documents are discarded with all terms behind them, and the others
are extended, until only complete terms are left. Rare terms, most of a large corpus's
vocabulary, are thus given up by their first bytes. Which prefixes are left is noted in
a bit table of fixed size, indexed by hash; prefixes that share a place are extended in
vain, and their terms are still counted exactly.

Each source gives each term a smoothed share of its words. Two sources are compared by
the sum of the differences of these shares, and a source with its whole language term
by term.

Defined cases: null text, language and source are empty; repeated rows count as
documents of their own; a source without terms gives all terms equal shares; sources of
a language without frequent terms do not differ; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.llm.common import read, staged
from tillcast.llm.word_runs import PlaceSet, WordRun, byte_kinds, groups, hashes, prefixes, split_words, text_runs

LETTERS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalpha()))
SMOOTHING = 5


def _count_words(rows: DataFrame, by: list[str], schema: str, count: Callable[[WordRun, int], list]) -> DataFrame:
    """Apply ``count`` to the words of texts that agree in ``by``, some MB of text at a
    time. It gets a number that stands for the language and returns columns."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, those in groups(*batch.columns[:-1]):
                for _, texts in text_runs(batch.column(len(by)).take(those), 8 << 20):
                    columns = count(split_words(texts, LETTERS), zlib.crc32(key[0].encode()))
                    same = [pa.array([k] * len(columns[0]), pa.string()) for k in key]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c).cast(f.type) for c, f in zip([*same, *columns], arrow)], schema=arrow)

    return rows.select(*by, "text").mapInArrow(scan, schema)


def frequent_terms(rows: DataFrame, least: int, length: int = 4, growth: int = 4, slots: int = 1 << 26) -> DataFrame:
    """``lang``, ``term`` (bytes) and ``slot`` (its hash) of each term that ``least``
    documents of a language hold. Prefixes have ``length`` bytes at first and grow by
    the factor ``growth``."""
    sc, known, levels = rows.sparkSession.sparkContext, 0, []
    left = None
    while left is None or left.bits.any():
        table = sc.broadcast(left)

        def count(run: WordRun, seed: int, table=table, known=known, length=length) -> list:
            sizes = np.diff(np.frombuffer(run.distinct.buffers()[1], np.int64, len(run.distinct) + 1))
            some = np.arange(len(sizes))
            if known:
                some = np.flatnonzero(sizes > known)
                places = hashes(prefixes(run.distinct.take(pa.array(some)), known), seed) % np.uint64(slots)
                some = some[table.value.holds(places.astype(np.int64))]
            cut = prefixes(run.distinct.take(pa.array(some)), length).dictionary_encode()
            # An odd key is a complete term, an even one a prefix of longer terms.
            keys, which = np.unique(cut.indices.to_numpy().astype(np.int64) * 2 + (sizes[some] <= length), return_inverse=True)
            of_word = np.full(len(sizes), -1)
            of_word[some] = which
            held = of_word[run.codes]
            pairs = np.unique(run.text[held >= 0] * len(keys) + held[held >= 0])
            found = cut.dictionary.take(pa.array(keys // 2))
            places = hashes(found, seed) % np.uint64(slots)
            return [found, keys % 2 == 1, places.astype(np.int64), np.bincount(pairs % max(len(keys), 1), minlength=len(keys))]

        docs = _count_words(rows, ["lang"], "lang string, term binary, complete boolean, slot long, docs long", count)
        level = staged(docs.groupBy("lang", "term", "complete", "slot").agg(F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= least))
        levels.append(level.where("complete").select("lang", "term", "slot"))
        left = PlaceSet.of(level.where("not complete"), slots)
        table.destroy()
        known, length = length, length * growth
    return reduce(DataFrame.unionAll, levels)


def term_counts(rows: DataFrame, terms: DataFrame, slots: int = 1 << 26) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: how often each of ``terms`` occurs in each source."""
    table = rows.sparkSession.sparkContext.broadcast(PlaceSet.of(terms, slots))

    def count(run: WordRun, seed: int) -> list:
        places = (hashes(run.distinct, seed) % np.uint64(slots)).astype(np.int64)
        some = np.flatnonzero(table.value.holds(places))
        return [run.distinct.take(pa.array(some)), np.bincount(run.codes, minlength=len(places))[some]]

    counts = (_count_words(rows, ["lang", "source"], "lang string, source string, term binary, n long", count)
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))
    return counts.join(terms.select("lang", "term"), ["lang", "term"])


def share(n: Column) -> Column:
    """The smoothed share of a term found ``n`` times among ``total`` words, in billionths."""
    return 1 + F.call_function("div", 1_000_000_000 * (n + SMOOTHING).cast("decimal(20)"),
                               (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(20)"))


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of differences between the sources of one or two blocks over a block of terms.

    Rows without a term tell a source's share of terms that it lacks, and how many terms
    the block has.
    """
    absent = rows["term"].isna()
    sources = rows[absent].sort_values(["part", "source"])
    names = pd.Index(sources["source"])
    base, terms = sources["share"].to_numpy(), int(sources["block_terms"].iloc[0])
    present = rows[~absent]
    column, found = pd.factorize(present["term"])
    shares = np.repeat(base[:, None], len(found), axis=1)
    shares[names.get_indexer(present["source"]), column] = present["share"]
    parts = sources["part"].to_numpy()
    split = int((parts == parts[0]).sum())
    others = slice(split, None) if split < len(names) else slice(None)
    out = []
    for i in range(split):
        value = np.abs(shares[others] - shares[i]).sum(axis=1) + (terms - len(found)) * np.abs(base[others] - base[i])
        out.append(pd.DataFrame({"source": names[i], "item": names[others], "value": value}))
    result = pd.concat(out)
    if split < len(names):
        result = pd.concat([result, result.rename(columns={"source": "item", "item": "source"})])
    result.insert(0, "lang", rows["lang"].iloc[0])
    return result[result["source"] != result["item"]]


def compare_sources(docs: DataFrame, least: int = 30, top: int = 50, source_block: int = 256,
                    term_block: int = 1024) -> DataFrame:
    """For each language and source: all other sources of the language by how much their
    vocabularies differ (part ``pair``), and the ``top`` terms that it uses more than the
    language does (part ``term``)."""
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = frequent_terms(rows, least)
    counts = staged(term_counts(rows, terms))
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = (rows.select("lang", "source").distinct()
               .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(vocabulary, "lang", "left").fillna(0, ["total", "terms"])
               .withColumn("part", F.floor((F.row_number().over(by_name) - 1) / source_block)))
    sources = staged(sources.withColumn("parts", F.max("part").over(Window.partitionBy("lang")) + 1))

    overall = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    overall = overall.join(overall.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("terms")), "lang")
    own = counts.join(sources, ["lang", "source"]).withColumn("share", share(F.col("n")))
    more = (own.join(overall.select("lang", "term", share(F.col("n")).alias("usual")), ["lang", "term"])
            .select("lang", "source", F.lit("term").alias("kind"), F.col("term").cast("string").alias("item"),
                    (F.col("share") - F.col("usual")).alias("value")).where("value > 0"))

    block = F.pmod(F.xxhash64("term"), F.floor(F.col("terms") / term_block) + 1).alias("block")
    blocks = terms.join(vocabulary, "lang").groupBy("lang", block).agg(F.count("*").alias("block_terms"))
    absent = (sources.join(blocks, "lang", "left").fillna(0, ["block", "block_terms"])
              .select("lang", "source", "part", "parts", "block", F.lit(None).cast("binary").alias("term"), "block_terms",
                      F.when(F.col("terms") > 0, share(F.lit(0))).otherwise(0).alias("share")))
    present = own.select("lang", "source", "part", "parts", block, "term", F.lit(0).cast("long").alias("block_terms"), "share")
    pairs = (absent.unionAll(present).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("lang", "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .applyInPandas(_differences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("kind"), "item", "value"))

    order = Window.partitionBy("lang", "source", "kind").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, more)]
    return (ranked[0].unionAll(ranked[1].where(F.col("rank") <= top))
            .select("lang", "source", F.col("kind").alias("part"), "item", "value", "rank"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ from each other and from the language."""
    return compare_sources(read(spark, source_dir, "documents"))

"""Document quality rules, with boilerplate found by how often lines recur on a host.

Lines are normalised (lower case, digits as 0, single spaces) and hashed. A line
that many different documents of one host share is boilerplate and does not count
as text; a document of which too little remains is rejected, as is one that fails
the base rules on length and repeated words.

Exact copies of one article share all their lines, which makes none of them
boilerplate. On each host, documents with equal text therefore count as one.

Defined cases: null text counts as empty and fails the length rule; null hosts are
one host; repeated rows get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.common import map_rows, read, saved

DIGITS = re.compile(r"[0-9]+")


def text_hash(text: str | None) -> int:
    return xxhash.xxh64_intdigest((text or "").encode("utf-8", "replace")) - (1 << 63)


def text_measures(text: str | None) -> tuple[int, int, int, int, int, list[int], list[int]]:
    """Words, their code points, symbols, repeated lines, words in repeated
    three-word windows, and the hash and word count of each distinct line."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, "#*$%&|<>"))
    seen, lines, repeated_lines = set(), Counter(), 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "replace").split())
        if n:
            repeated_lines += line in seen
            seen.add(line)
            normal = DIGITS.sub("0", " ".join(line.lower().split()))
            lines[text_hash(normal)] += n
    windows = list(zip(words, words[1:], words[2:]))
    counts, repeated_words, end = Counter(windows), 0, 0
    if len(counts) < len(windows):
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated_words += i + 3 - max(i, end)
                end = i + 3
    return len(words), chars, symbols, repeated_lines, repeated_words, list(lines), list(lines.values())


def judge_quality(docs: DataFrame, host: str = "source", least_documents: int = 20,
                  least_share: float = 0.01, remaining: float = 0.3) -> DataFrame:
    """The measures and verdict of each document.

    A line is boilerplate on a host if more than ``least_documents`` different documents and
    more than ``least_share`` of the host's documents hold it. A document is kept if
    it passes the base rules and at least ``remaining`` of its words are in other lines.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = map_rows(
        docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")),
        ["doc_id", "host", "text"],
        f"doc_id {kind}, host string, copy long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, lines array<long>, line_words array<long>",
        lambda: lambda doc_id, host, text: [(doc_id, host, text_hash(text), *text_measures(text))])
    # The row number is written with the rows, so it stays the same in all later steps.
    measured = saved(measured.withColumn("row", F.monotonically_increasing_id()))

    held = measured.select("row", "host", F.explode(F.arrays_zip(
        F.col("lines").alias("line"), F.col("line_words").alias("words"))).alias("l")).select(
        "row", "host", "l.line", "l.words")
    firsts = measured.groupBy("host", "copy").agg(F.min("row").alias("row")).select("row")
    different = measured.select("row", "host", "lines").join(firsts.hint("shuffle_hash"), "row", "left_semi")
    sizes = measured.groupBy("host").agg(F.count("*").alias("documents"))
    common = (different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > least_documents)
              .join(sizes, "host").where(F.col("n") > least_share * F.col("documents")).select("host", "line"))
    lost = held.join(common, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("lost"))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return measured.join(lost, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= remaining * F.col("n_words"))).alias("kept"),
        (F.col("n_words") - left).alias("boilerplate_words"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge all documents, so that thin and boilerplate texts can be left out of training."""
    return judge_quality(read(spark, source_dir, "documents"))

"""Secret scans over every version of every file, without scanning twice.

A version's content is its blob, named by the SHA-256 of its text. A ledger table
records which blobs have been scanned under which version of the rules, with the
spans found. A scan reads only blobs that the ledger lacks under the current
rules, adds them to the ledger and joins the findings back to every path that
holds the blob. Everything runs as DataFrame expressions.

Defined cases: null text counts as empty and has no findings; repeated rows and
equal texts under many paths are scanned once and reported for each row; an empty
table gives an empty result. A scan that stops before the ledger is written leaves
it as it was; entries written twice are read once.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.llm.common import read
from tillcast.sources.tables import read_parquet_if_present


class Rule(NamedTuple):
    """Matches of ``pattern``, leftmost first and without overlap, of which the
    text of ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    # A run of these characters matches whole, so its length can stand in the pattern.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----"),
)
SPAN = "struct<start:int,rank:int,kind:string,end:int>"
FINDINGS = "blob string, rules string, spans array<struct<start:int,rank:int,kind:string,end:int>>"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """Positions of a rule's matches. The texts between matches and the matches
    themselves take turns, so their lengths add up to the positions."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("judged"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        found = F.when(part["judged"] >= rule.least, F.array_append(state["found"], span)).otherwise(
            state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of all rules in code points, ``end`` exclusive, by start and then
    in the order of the rules."""
    return F.array_sort(F.concat(*[_spans(text, i, r) for i, r in enumerate(rules)]))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by ``spans`` replaced by ``mark``."""
    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, kept).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    finish = F.aggregate(spans, start, step,
                         lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, finish).otherwise(text)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` for each row of ``versions``.

    ``ledger`` is the folder of the ledger table; blobs not yet in it under these
    rules are scanned and added.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = texts.select("doc_id", "blob")
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    known = read_parquet_if_present(spark, ledger)
    if known is not None:
        unseen = unseen.join(known.where(F.col("rules") == version), "blob", "left_anti")
    # One holder of each new blob is read; hashing its small side spares sorting the texts.
    unseen = unseen.withColumnRenamed("blob", "new_blob").hint("shuffle_hash")
    fresh = texts.join(unseen, (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("holder")),
                       "left_semi")
    (fresh.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    found = (spark.read.schema(FINDINGS).parquet(ledger)
             .where((F.col("rules") == version) & (F.size("spans") > 0))
             .dropDuplicates(["blob"]).select("blob", "spans"))
    none = F.array().cast(f"array<{SPAN}>")
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold passwords, tokens and keys: counts per kind, and all spans."""
    found = scan_versions(read(spark, source_dir, "documents"), output_path(spark, source_dir, "secret_ledger"))
    kinds = ("assign", "access", "hex")

    def only(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    base = only(*kinds)
    return found.select("doc_id", *[F.size(only(k)).cast("long").alias(f"n_{k}") for k in kinds], F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("spans")).alias("spans"))

"""Turn a document table into packed training sequences.

Each stage gets the Spark session, the documents that the stage before kept, and
the folder of the source tables. All stages but the last return the columns of the
documents. Null texts count as empty, a repeated row is a copy like any other, and
an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.llm.common import read, scratch, staged
from tillcast.llm.mixing import LANGUAGE_WEIGHTS, mix, text_form
from tillcast.llm.packing import packed_pieces
from tillcast.llm.secrets import redact, scan_versions
from tillcast.llm.simhash import near_duplicate_groups
from tillcast.llm.toxicity import toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    score = toxicity_scorer(docs, read(spark, source_dir, "labels"))
    return docs.where(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest id."""
    # Ids may be null or repeated, so rows are told apart by a number written with them.
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("least")
    kept = members.groupBy("component_id").agg(least).select("least._row")
    return rows.join(kept.hint("shuffle_hash"), "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys by a mark; every document stays."""
    found = scan_versions(docs, output_path(spark, source_dir, "secret_ledger"))
    found = found.where(F.size("spans") > 0).select(
        F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"])
    marked = docs.join(found, F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_blob"), "left")
    text = F.when(F.col("_blob").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_blob").isNull(), F.col("n_chars")).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return marked.select(*[changed.get(c, F.col(f"`{c}`")) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring languages and sources to their target weights; a document may recur,
    once for each epoch that takes it."""
    return mix(docs, text_form(docs), LANGUAGE_WEIGHTS).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``. Only the last one's table stays."""
    docs = read(spark, source_dir, "documents")
    with scratch(spark) as written:
        for _, stage in STAGES:
            docs = staged(stage(spark, docs, source_dir))
        written.pop()
    return docs

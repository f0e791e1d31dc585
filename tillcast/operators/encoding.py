"""Category vocabularies, one-hot slot layouts and feature vectors.

A column's levels are its distinct non-null values as text, numbered from 0
by falling row count, ties by ascending text. A one-hot block has a slot for
every level but the last; numeric features follow the blocks. The same
layout names the slots of every model, so importances and weights can be
read.

Vocabularies are counted by Spark (one unpivot and one aggregation for all
columns, combined map-side); only the ordered level lists, whose size is the
number of distinct levels and not the number of rows, reach the driver as
model state, exactly as a fitted string indexer holds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import bounded
from tillcast.operators.ranking import numbered


def level_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def _counted(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, n) for every non-null level of ``cols``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(c).alias("level"))
                                for c in cols])).alias("p")
    return (df.select(pairs).select("p.column_name", "p.level").where(F.col("level").isNotNull())
            .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n")))


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, n, idx) for every non-null level of ``cols``."""
    return numbered(_counted(df, cols), "column_name", [F.col("n").desc(), F.col("level").asc()], "idx")


def _positions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")


def slot_layout(vocab: DataFrame, cols: Sequence[str], numerics: Sequence[str] = ()) -> DataFrame:
    """(idx, name, column_name, level) for every slot of the feature vector:
    one-hot blocks of ``cols`` in order (each without its last level), then
    ``numerics``."""
    spark = vocab.sparkSession
    sizes = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("levels"))
    order = _positions(vocab, cols).join(sizes, "column_name", "left").fillna(0, ["levels"])
    before = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = order.select("column_name", "pos", "levels",
                           F.coalesce(F.sum(F.greatest(F.col("levels") - 1, F.lit(0))).over(before),
                                      F.lit(0)).alias("offset"))
    onehot = (vocab.join(bounded(offsets), "column_name")
              .where(F.col("idx") < F.col("levels") - 1)
              .select((F.col("offset") + F.col("idx")).cast("int").alias("idx"),
                      F.concat(F.col("column_name"), F.lit("_vec_"), F.col("level")).alias("name"),
                      "column_name", "level"))
    if not numerics:
        return onehot
    # Numeric slots follow the last block: its offset plus its slot count.
    last = offsets.where(F.col("pos") == len(cols) - 1)
    numeric = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(k).alias("k"))
                                  for k, n in enumerate(numerics)])).alias("x")
    numeric_slots = last.select("offset", "levels", numeric).select(
        (F.col("offset") + F.greatest(F.col("levels") - 1, F.lit(0)) + F.col("x.k")).cast("int").alias("idx"),
        F.col("x.name").alias("name"), F.col("x.name").alias("column_name"),
        F.lit(None).cast("string").alias("level"))
    return onehot.unionByName(numeric_slots)


def sparse_entries(rows: DataFrame, layout: DataFrame, cols: Sequence[str], numerics: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """One row per input row and non-zero slot: ``carry`` columns, idx, value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(c).alias("level"))
                                for c in cols])).alias("p")
    exploded = rows.select(*carry, pairs).select(*carry, "p.column_name", "p.level")
    slots = layout.where(F.col("level").isNotNull()).select("column_name", "level", "idx")
    onehot = (exploded.join(bounded(slots), ["column_name", "level"])
              .select(*carry, "idx", F.lit(1.0).alias("value")))
    if not numerics:
        return onehot
    num_slots = layout.where(F.col("level").isNull()).select(F.col("column_name").alias("__num"), "idx")
    vals = F.explode(F.array(*[F.struct(F.lit(n).alias("__num"), F.col(n).cast("double").alias("value"))
                               for n in numerics])).alias("v")
    numeric = (rows.select(*carry, vals).select(*carry, "v.__num", "v.value")
               .where(F.col("value") != 0)
               .join(F.broadcast(num_slots), "__num").select(*carry, "idx", "value"))
    return onehot.unionByName(numeric)


@dataclass
class OneHotLayout:
    """A fitted one-hot layout: ordered levels per column and slot names."""
    columns: list[str]
    labels: list[list[str]]
    numerics: list[str]

    @property
    def encoded(self) -> list[tuple[str, list[str]]]:
        """Columns that get a block (two or more levels), with their levels."""
        return [(c, lv) for c, lv in zip(self.columns, self.labels) if len(lv) > 1]

    @property
    def names(self) -> list[str]:
        out = [f"{c}_vec_{lv}" for c, levels in self.encoded for lv in levels[:-1]]
        return out + list(self.numerics)

    @property
    def size(self) -> int:
        return len(self.names)


def fit_layout(train: DataFrame, cols: Sequence[str], numerics: Sequence[str] = ()) -> OneHotLayout:
    """Count the levels of ``cols`` on ``train`` and fix the slot layout."""
    # The ranked levels are the fitted layout itself, held by the driver like
    # any fitted indexer; they are fetched as rows, never gathered into one
    # array inside a task.
    found: dict[str, list[tuple[int, str]]] = {}
    for r in _counted(train, cols).toLocalIterator():
        found.setdefault(r["column_name"], []).append((-r["n"], r["level"]))
    labels = [[lv for _, lv in sorted(found.get(c, []))] for c in cols]
    return OneHotLayout(list(cols), labels, list(numerics))


def coded_rows(rows: DataFrame, cats: Sequence[str], nums: Sequence[str], label: str) -> tuple[DataFrame, OneHotLayout]:
    """Per row a hash of its content, the label, a code per category and the numbers; and
    the layout that the codes belong to."""
    texts = rows.select(F.xxhash64(*rows.columns).alias("row"), F.col(label).cast("double").alias("label"),
                        *[level_text(c).alias(f"t{j}") for j, c in enumerate(cats)],
                        *[F.col(c).cast("double").alias(f"x{j}") for j, c in enumerate(nums)])
    indexer = StringIndexer(inputCols=[f"t{j}" for j in range(len(cats))], outputCols=[f"i{j}" for j in range(len(cats))],
                            stringOrderType="frequencyDesc", handleInvalid="keep").fit(texts)
    codes = indexer.transform(texts).select("row", "label", *[F.col(f"i{j}").cast("int").alias(f"c{j}") for j in range(len(cats))],
                                            *[f"x{j}" for j in range(len(nums))])
    return codes, OneHotLayout(list(cats), [list(levels) for levels in indexer.labelsArray], list(nums))


def vector_pipeline(layout: OneHotLayout, train: DataFrame, output: str = "features",
                    unknown_level: bool = False) -> PipelineModel:
    """A fitted pipeline of built-in stages that maps rows to the layout's
    sparse vectors.

    Known levels are looked up in the layout's label lists; an unseen or
    null level gets the last level's index, so it encodes as an all-zero
    block, like the last level. With ``unknown_level`` the last level has a
    slot as well, and only unseen and null levels encode as zeros.
    """
    encoded = layout.encoded if not unknown_level else [(c, lv) for c, lv in zip(layout.columns, layout.labels) if lv]
    spare = 0 if unknown_level else 1
    stages = []
    vec_cols = []
    if encoded:
        cols = [c for c, _ in encoded]
        as_text = SQLTransformer(statement="SELECT *, " + ", ".join(
            f"CAST(`{c}` AS STRING) AS `__txt_{c}`" for c in cols) + " FROM __THIS__")
        indexer = StringIndexerModel.from_arrays_of_labels(
            [lv for _, lv in encoded], inputCols=[f"__txt_{c}" for c in cols],
            outputCols=[f"__raw_{c}" for c in cols], handleInvalid="keep")
        clip = SQLTransformer(statement="SELECT *, " + ", ".join(
            f"LEAST(`__raw_{c}`, {float(len(lv) - spare)}) AS `__idx_{c}`" for c, lv in encoded)
            + " FROM __THIS__")
        rows = train.select(*cols)
        if unknown_level:  # a row of nulls shows the encoder the unknown level of every column
            rows = rows.unionByName(rows.sparkSession.createDataFrame([(None,) * len(cols)], rows.schema.simpleString()[7:-1]))
        staged = clip.transform(indexer.transform(as_text.transform(rows)))
        encoder = OneHotEncoder(inputCols=[f"__idx_{c}" for c in cols],
                                outputCols=[f"__vec_{c}" for c in cols], dropLast=True).fit(staged)
        stages = [as_text, indexer, clip, encoder]
        vec_cols = [f"__vec_{c}" for c in cols]
    assembler = VectorAssembler(inputCols=vec_cols + list(layout.numerics), outputCol=output)
    return PipelineModel(stages + [assembler])

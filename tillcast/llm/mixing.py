"""Mix sources to target weights under a token budget.

The corpus is a tree: domain, then language, then source. Each node has a weight
among its siblings. The budget goes down the tree: a node's share follows its
weight, and what a node cannot supply goes to its siblings, in proportion to their
weights. Because a node's supply is the sum of its leaves, a shortage reaches other
branches only when the whole branch is short.

Each source then gives a prefix of its documents in a seeded order. A source whose
share exceeds its tokens gives whole epochs first, each with an order of its own.

Defined cases: null and empty names are one node; documents without words are
carried along in whole epochs; repeated rows are taken or left together; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import read, saved
from tillcast.operators.joins import bounded

LEVELS = ("domain", "language", "source")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``share`` to ``nodes`` (``weight``, ``supply``, ``budget`` of the parent).

    Siblings that run short, taken in order of supply per weight, give all they
    have; the others divide the rest by weight.
    """
    ratio = F.col("supply") / F.col("weight")
    siblings = Window.partitionBy(*parent)
    before = siblings.orderBy(ratio, "name").rowsBetween(Window.unboundedPreceding, -1)
    used, weight = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("supply", "weight"))
    level = (F.col("budget") - used) / (F.sum("weight").over(siblings) - weight)
    nodes = nodes.withColumn("short", ratio <= level)
    rest = F.col("budget") - F.sum(F.when(F.col("short"), F.col("supply")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("short"), 0.0).otherwise(F.col("weight"))).over(siblings)
    return nodes.withColumn("share", F.when(F.col("short"), F.col("supply"))
                            .otherwise(rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))).drop("short")


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]],
                 flatten: float, epochs: int) -> DataFrame:
    """``share``, the tokens that each leaf (``domain``, ``language``, ``source``, ``tokens``) gives.

    ``weights`` names target weights by level; at such a level, a node not named
    weighs as much as the least of the named ones. At the other levels a node weighs
    its tokens to the power of ``flatten``, which lifts small nodes.
    """
    out = None
    for i, level in enumerate(LEVELS):
        parent, path = list(LEVELS[:i]), list(LEVELS[:i + 1])
        named = weights.get(level, {})
        if not named:
            own = F.pow(F.greatest(F.col("tokens"), F.lit(1)).cast("double"), F.lit(flatten))
        else:
            table = F.create_map(*[F.lit(x) for pair in named.items() for x in (pair[0], float(pair[1]))])
            own = F.coalesce(F.try_element_at(table, F.col(level)), F.lit(float(min(named.values()))))
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens")).select(
            *path, own.alias("weight"), (F.col("tokens") * float(epochs)).alias("supply"),
            F.col(level).alias("name"))
        if out is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(out.select(*parent, F.col("share").alias("budget")), parent)
        out = share_budget(nodes, parent)
    return out.select(*LEVELS, "share").join(leaves, list(LEVELS))


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, Mapping[str, float]] | None = None,
        budget: float | None = None, flatten: float = 0.7, epochs: int = 4, seed: int = 42) -> DataFrame:
    """The columns of ``docs`` as a struct ``doc``, once per epoch that takes the
    document, with ``epoch``, ``tokens`` (words) and the names of its leaf.

    ``budget`` is in tokens; by default as many as the corpus holds.
    """
    named = [F.coalesce(c.cast("string"), F.lit("")).alias(n)
             for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")))]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *named,
                       words.alias("tokens"))
    sizes = saved(rows.select(*LEVELS, "tokens", F.col("doc.doc_id").alias("doc_id")))
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    whole = F.floor(F.col("share") / F.greatest("tokens", F.lit(1)))
    plan = leaf_budgets(leaves, budget, weights or {}, flatten, epochs).select(
        *LEVELS, F.when(F.col("tokens") == 0, 1).otherwise(whole).cast("int").alias("whole"),
        (F.col("share") - whole * F.col("tokens")).alias("rest"))

    def place(doc_id: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, doc_id)

    # The last epoch is cut at the place where the leaf's budget ends. Sums per slice of
    # the order find the slice with the cut; only its documents are then put in order.
    placed = sizes.join(plan, list(LEVELS)).withColumn("at", place(F.col("doc_id"), F.col("whole")))
    placed = placed.withColumn("slice", F.shiftright("at", 48))
    leaf = Window.partitionBy(*LEVELS)
    slices = (placed.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
              .withColumn("before", F.sum("n").over(leaf.orderBy("slice")) - F.col("n"))
              .where("before <= rest AND before + n > rest").select(*LEVELS, "slice", "before"))
    order = leaf.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (placed.join(slices, [*LEVELS, "slice"]).withColumn("upto", F.col("before") + F.sum("tokens").over(order))
            .where("upto > rest").groupBy(*LEVELS).agg(F.min("at").alias("cut")))
    plan = plan.join(cuts, list(LEVELS), "left").select(
        *LEVELS, "whole", F.coalesce("cut", F.when(F.col("rest") >= 1, F.lit((1 << 63) - 1))
                                     .otherwise(F.lit(-(1 << 63)))).alias("cut"))
    # The plan has a row for each source. Sent to all tasks, it spares moving the texts.
    plan = bounded(saved(plan), 100_000)
    more = (place(F.col("doc.doc_id"), F.col("whole")) < F.col("cut")).cast("int")
    taken = rows.join(plan, list(LEVELS)).withColumn("times", F.col("whole") + more).where("times > 0")
    return taken.select("doc", *LEVELS, "tokens", F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))


#: Production targets: English three times any other language, named or not.
LANGUAGE_WEIGHTS = {"language": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def text_form(docs: DataFrame) -> Column:
    """The domain of a document whose table names none: long or short form."""
    return F.when(F.length("text") >= 4000, "long").otherwise("short")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of all documents: which are taken, and in which epochs."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, text_form(docs), LANGUAGE_WEIGHTS).select("doc.doc_id", "epoch", *LEVELS, "tokens")

"""Feature preparation queries: vocabularies, one-hot slots, sparse feature
vectors, the repeatable split and scaling, plus the simple models used to
check the fitted ones (per-category means, a small least-squares design)."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import checkpoint_dir, output_path
from tillcast.functions.splits import split_label
from tillcast.operators.cleaning import require
from tillcast.operators.encoding import (fit_layout, level_counts, slot_layout, sparse_entries,
                                         vector_pipeline)
from tillcast.operators.joins import bounded
from tillcast.operators.metrics import regression_metrics
from tillcast.plans.prepare import enriched_sales, enriched_supply, with_prepared
from tillcast.sources.copies import Copies

SUPPLY_CATEGORICALS = ("Category", "StoreID", "SupplierID", "LocationID", "Region", "State", "Zip",
                       "ProductName")
SUPPLY_NUMERICS = ("Costs", "ProductionVolumes")
SUPPLY_LABEL = "NumberOfProductsSold"
SUPPLY_KEY = ("SKU", "StoreID", "SupplierID", "LocationID")

POS_CATEGORICALS = ("SKU", "Category", "StoreID", "Year", "Mon", "Qtr", "HourOfDay", "DayOfWeek",
                    "Location", "Region", "State", "Zip")
POS_LABEL = "Quantity"
POS_KEY = ("StoreID", "SKU", "Quantity", "Date", "Time")

FOREST_SPLIT = (12345, 0.8)
LINEAR_SPLIT = (1234567, 0.9)


def supply_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched supply records with all ten features present."""
    return require(enriched_supply(spark, source_dir), SUPPLY_CATEGORICALS + SUPPLY_NUMERICS)


def pos_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched sales with all twelve categorical features present."""
    return require(enriched_sales(spark, source_dir), POS_CATEGORICALS)


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels of each supply categorical numbered by falling frequency."""
    return level_counts(enriched_supply(spark, source_dir), SUPPLY_CATEGORICALS)


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category as an array of indicator slots, one per level but the last."""
    rows = require(enriched_supply(spark, source_dir), ["Category"])
    vocab = (level_counts(rows, ["Category"])
             .select(F.col("level").alias("Category"), "idx",
                     F.count(F.lit(1)).over(Window.partitionBy("column_name")).alias("levels")))
    coded = rows.join(bounded(vocab), "Category")
    vec = F.transform(F.array_repeat(F.lit(0.0), (F.col("levels") - 1).cast("int")),
                      lambda _, i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return coded.select("SKU", "StoreID", "SupplierID", "LocationID", "ProductName", "Category",
                        vec.alias("Category_vec"))


def feature_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name of every slot of the supply feature vector."""
    rows = supply_feature_rows(spark, source_dir)
    layout = slot_layout(level_counts(rows, SUPPLY_CATEGORICALS), SUPPLY_CATEGORICALS, SUPPLY_NUMERICS)
    return layout.select("idx", "name")


def fixed_layout(rows: DataFrame, cols, numerics=()) -> DataFrame:
    """The slot layout of ``rows``, computed once and checkpointed: it is
    small (one row per slot), and both its size check and the encoding join
    then read the stored copy instead of recounting the levels."""
    checkpoint_dir(rows.sparkSession)
    return slot_layout(level_counts(rows, cols), cols, numerics).checkpoint(eager=True)


def _written(rows: DataFrame, columns, path: str) -> DataFrame:
    """The ``columns`` of ``rows``, prepared once: levels and entries are then read
    from the written copy."""
    return Copies(rows.sparkSession, path).replace_table(rows.select(*dict.fromkeys(columns)))


def encode_supply_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-zero entries of every usable supply record's feature vector."""
    carried = ["SKU", "StoreID", "SupplierID", "LocationID", "ProductName"]
    rows = _written(supply_feature_rows(spark, source_dir), [*carried, *SUPPLY_CATEGORICALS, *SUPPLY_NUMERICS],
                    output_path(spark, source_dir, "features/supply"))
    layout = fixed_layout(rows, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS)
    return sparse_entries(rows, layout, SUPPLY_CATEGORICALS, SUPPLY_NUMERICS, carried)


def encode_pos_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-zero one-hot entries of every usable enriched sale."""
    carried = ["StoreID", "SKU", "Quantity", "Date", "Time", "LocationID", "Address"]
    rows = _written(pos_feature_rows(spark, source_dir), [*carried, *POS_CATEGORICALS],
                    output_path(spark, source_dir, "features/pos"))
    return sparse_entries(rows, fixed_layout(rows, POS_CATEGORICALS), POS_CATEGORICALS, (), carried)


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and units of the repeatable 80/20 split of enriched sales."""
    seed, share = FOREST_SPLIT
    return (enriched_sales(spark, source_dir).withColumn("split", split_label(seed, share, POS_KEY))
            .groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                  F.sum("Quantity").cast("bigint").alias("units")))


def fit_std(train: DataFrame, cols) -> dict[str, float]:
    """Sample standard deviation of each column over ``train``."""
    row = train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (row[c] or 0.0) for c in cols}


def scale_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training standard deviation of Costs and ProductionVolumes, and the
    spread and maximum of the scaled values."""
    seed, share = LINEAR_SPLIT
    rows = (require(enriched_supply(spark, source_dir), SUPPLY_NUMERICS)
            .withColumn("split", split_label(seed, share, SUPPLY_KEY)))
    std = fit_std(rows.where(F.col("split") == "train"), SUPPLY_NUMERICS)
    scaled = rows.select("split", *[(F.col(c) / F.lit(std[c]) if std[c] else F.lit(0.0)).alias(c)
                                    for c in SUPPLY_NUMERICS])
    train = F.col("split") == "train"
    stats = scaled.agg(*[F.stddev_samp(F.when(train, F.col(c))).alias(f"s_{c}") for c in SUPPLY_NUMERICS],
                       *[F.max(c).alias(f"m_{c}") for c in SUPPLY_NUMERICS])
    parts = [stats.select(F.lit(c).alias("feature"), F.lit(float(std[c])).alias("train_std"),
                          F.col(f"s_{c}").alias("scaled_train_std"), F.col(f"m_{c}").alias("scaled_max"))
             for c in SUPPLY_NUMERICS]
    return parts[0].unionByName(parts[1])


def naive_forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of forecasting each line by its category's training mean; a category
    without training lines gets the mean of all."""
    seed, share = FOREST_SPLIT
    rows = (require(enriched_sales(spark, source_dir), [POS_LABEL])
            .withColumn("split", split_label(seed, share, POS_KEY)))
    # The means must be known before any line is scored, so the prepared lines are read twice.
    rows = _written(rows, ["Category", POS_LABEL, "split"], output_path(spark, source_dir, "features/naive_forecast"))
    checkpoint_dir(spark)
    train = rows.where(F.col("split") == "train").groupBy("Category").agg(
        F.sum(POS_LABEL).alias("units"), F.count("*").alias("lines")).checkpoint()
    means = train.select(F.col("Category").alias("known"), (F.col("units") / F.col("lines")).alias("mean"))
    overall = train.agg((F.sum("units") / F.sum("lines")).alias("overall")).first()["overall"]
    scored = rows.join(bounded(means), F.col("Category").eqNullSafe(F.col("known")), "left").select(
        "split", POS_LABEL, F.coalesce("mean", F.lit(overall).cast("double")).alias("prediction"))
    return regression_metrics(scored, POS_LABEL)


def narrow_supply_linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact least squares of units sold on volume, cost and category
    indicators (normal equations), one row per term."""
    rows = require(enriched_supply(spark, source_dir),
                   ["Category", "Costs", "ProductionVolumes", SUPPLY_LABEL])
    layout = fit_layout(rows, ["Category"], ["ProductionVolumes", "Costs"])
    data = vector_pipeline(layout, rows).transform(rows)
    model = LinearRegression(featuresCol="features", labelCol=SUPPLY_LABEL, solver="normal",
                             regParam=0.0, standardization=False, fitIntercept=True).fit(data)
    names = layout.names
    coef = [float(v) for v in model.coefficients.toArray()]
    order = ["ProductionVolumes", "Costs"] + [n for n in names if n.startswith("Category_vec_")]
    value = dict(zip(names, coef))
    return spark.createDataFrame([("intercept", float(model.intercept))] + [(n, value[n]) for n in order],
                                 "term string, coefficient double")


INDEX_CATEGORIES_SQL = with_prepared("""
SELECT column_name, level, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1
                                   AS INTEGER) AS idx
FROM (SELECT column_name, level, count(*) AS n FROM (
        UNPIVOT (SELECT Category, CAST(StoreID AS VARCHAR) AS StoreID, CAST(SupplierID AS VARCHAR) AS SupplierID,
                        CAST(LocationID AS VARCHAR) AS LocationID, Region, State, Zip, ProductName
                 FROM enriched_supply)
        ON Category, StoreID, SupplierID, LocationID, Region, State, Zip, ProductName
        INTO NAME column_name VALUE level)
      WHERE level IS NOT NULL GROUP BY column_name, level)
""")

SPLIT_TRAIN_TEST_SQL = with_prepared("""
SELECT CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '12345', CAST(StoreID AS VARCHAR), SKU,
                        CAST(Quantity AS VARCHAR), Date, Time)), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split,
       count(*) AS n, CAST(sum(Quantity) AS BIGINT) AS units
FROM enriched_pos GROUP BY 1
""")

SUPPLY_SLOTS_SQL = """
usable_supply AS (
  SELECT * FROM enriched_supply WHERE Category IS NOT NULL AND StoreID IS NOT NULL
    AND SupplierID IS NOT NULL AND LocationID IS NOT NULL AND Region IS NOT NULL AND State IS NOT NULL
    AND Zip IS NOT NULL AND ProductName IS NOT NULL AND Costs IS NOT NULL AND NOT isnan(Costs)
    AND ProductionVolumes IS NOT NULL),
supply_levels AS (
  SELECT column_name, level, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS li,
         count(*) OVER (PARTITION BY column_name) AS levels
  FROM (SELECT column_name, level, count(*) AS n FROM (
          UNPIVOT (SELECT Category, CAST(StoreID AS VARCHAR) AS StoreID, CAST(SupplierID AS VARCHAR) AS SupplierID,
                          CAST(LocationID AS VARCHAR) AS LocationID, Region, State, Zip, ProductName
                   FROM usable_supply)
          ON Category, StoreID, SupplierID, LocationID, Region, State, Zip, ProductName
          INTO NAME column_name VALUE level)
        GROUP BY column_name, level)),
supply_blocks AS (
  SELECT column_name, levels, pos,
         coalesce(sum(levels - 1) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT DISTINCT column_name, levels,
               list_position(['Category','StoreID','SupplierID','LocationID','Region','State','Zip',
                              'ProductName'], column_name) AS pos FROM supply_levels)),
supply_slots AS (
  SELECT CAST(b.off + l.li AS INTEGER) AS idx, l.column_name || '_vec_' || l.level AS name,
         l.column_name, l.level
  FROM supply_levels l JOIN supply_blocks b USING (column_name) WHERE l.li < l.levels - 1
  UNION ALL
  SELECT CAST((SELECT sum(levels - 1) FROM supply_blocks) AS INTEGER), 'Costs', 'Costs', NULL
  UNION ALL
  SELECT CAST((SELECT sum(levels - 1) FROM supply_blocks) + 1 AS INTEGER), 'ProductionVolumes',
         'ProductionVolumes', NULL)
"""

FEATURE_DICTIONARY_SQL = with_prepared("SELECT idx, name FROM supply_slots", more_ctes=SUPPLY_SLOTS_SQL)

ENCODE_SUPPLY_FEATURES_SQL = with_prepared("""
SELECT x.k_sku AS SKU, x.k_store AS StoreID, x.k_supplier AS SupplierID, x.k_loc AS LocationID,
       x.k_name AS ProductName, s.idx, 1.0 AS value
FROM (UNPIVOT (SELECT SKU AS k_sku, StoreID AS k_store, SupplierID AS k_supplier, LocationID AS k_loc,
                      ProductName AS k_name, Category, CAST(StoreID AS VARCHAR) AS StoreID,
                      CAST(SupplierID AS VARCHAR) AS SupplierID, CAST(LocationID AS VARCHAR) AS LocationID,
                      Region, State, Zip, ProductName
               FROM usable_supply)
      ON Category, StoreID, SupplierID, LocationID, Region, State, Zip, ProductName
      INTO NAME column_name VALUE level) x
JOIN supply_slots s ON s.column_name = x.column_name AND s.level = x.level
UNION ALL
SELECT SKU, StoreID, SupplierID, LocationID, ProductName,
       (SELECT idx FROM supply_slots WHERE name = 'Costs'), Costs
FROM usable_supply WHERE Costs <> 0
UNION ALL
SELECT SKU, StoreID, SupplierID, LocationID, ProductName,
       (SELECT idx FROM supply_slots WHERE name = 'ProductionVolumes'), CAST(ProductionVolumes AS DOUBLE)
FROM usable_supply WHERE ProductionVolumes <> 0
""", more_ctes=SUPPLY_SLOTS_SQL)

NAIVE_FORECAST_METRICS_SQL = with_prepared("""
SELECT split, count(*) AS n,
       CASE WHEN var_pop(Quantity) > 0 THEN 1 - avg((Quantity - pred) ^ 2) / var_pop(Quantity) END AS r2,
       avg(abs(Quantity - pred)) AS mae, sqrt(avg((Quantity - pred) ^ 2)) AS rmse
FROM (SELECT s.split, s.Quantity,
             coalesce(m.cat_mean, (SELECT avg(Quantity) FROM split_pos WHERE split = 'train')) AS pred
      FROM split_pos s LEFT JOIN (SELECT Category, avg(Quantity) AS cat_mean FROM split_pos
                                  WHERE split = 'train' GROUP BY Category) m
        ON s.Category IS NOT DISTINCT FROM m.Category)
GROUP BY split
""", more_ctes="""
split_pos AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '12345', CAST(StoreID AS VARCHAR), SKU,
                         CAST(Quantity AS VARCHAR), Date, Time)), 1, 8)) AS BIGINT) % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
  FROM enriched_pos WHERE Quantity IS NOT NULL)
""")

SCALE_FEATURES_SQL = with_prepared("""
SELECT 'Costs' AS feature, s AS train_std,
       stddev_samp(CASE WHEN split = 'train' THEN sc END) AS scaled_train_std, max(sc) AS scaled_max
FROM (SELECT split, s, CASE WHEN s > 0 THEN Costs / s ELSE 0.0 END AS sc
      FROM split_supply, (SELECT stddev_samp(Costs) AS s FROM split_supply WHERE split = 'train'))
GROUP BY s
UNION ALL
SELECT 'ProductionVolumes', s,
       stddev_samp(CASE WHEN split = 'train' THEN sc END), max(sc)
FROM (SELECT split, s, CASE WHEN s > 0 THEN ProductionVolumes / s ELSE 0.0 END AS sc
      FROM split_supply, (SELECT stddev_samp(ProductionVolumes) AS s FROM split_supply WHERE split = 'train'))
GROUP BY s
""", more_ctes="""
split_supply AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '1234567', SKU, CAST(StoreID AS VARCHAR),
                         CAST(SupplierID AS VARCHAR), CAST(LocationID AS VARCHAR))), 1, 8)) AS BIGINT)
                      % 10000 < 9000
            THEN 'train' ELSE 'test' END AS split
  FROM enriched_supply WHERE Costs IS NOT NULL AND NOT isnan(Costs) AND ProductionVolumes IS NOT NULL)
""")

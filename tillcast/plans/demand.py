"""Forecasts that stores and buyers act on: daily demand per store, what is
short and who can supply it, and how saved forecasts compare with later sales."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import output_path
from tillcast.functions.calendar import calendar_columns
from tillcast.plans.prepare import cleaned, dated_sales, raw
from tillcast.plans.serving import saved_forecasts
from tillcast.sources.copies import Copies

HISTORY = ("2022-01-01", "2023-12-31")
COMING = ("2024-01-01", "2024-03-31")
#: Days of average sales that every effect must outweigh, so that stores with few
#: sales keep close to their mean.
CAUTION = 60.0


def demand_effects(days: np.ndarray, start: np.datetime64, end: np.datetime64) -> np.ndarray:
    """What may move a store's demand on each of ``days``: the trend, held at its
    last level after ``end``; the season as two waves a year; and the weekday."""
    weekday = (days.astype("datetime64[D]").astype(int) + 3) % 7
    year = 2 * np.pi * ((days - days.astype("datetime64[Y]").astype("datetime64[D]")).astype(int) / 365.25)
    span = (end - start).astype(int)
    trend = np.minimum((days - start).astype(int), span) / max(span, 1) - 0.5
    return np.column_stack([trend, np.sin(year), np.cos(year), np.sin(2 * year), np.cos(2 * year),
                            weekday[:, None] == np.arange(7)]).astype(float)


def forecast_days(units: DataFrame, stores: DataFrame, history: tuple[str, str], coming: tuple[str, str]) -> DataFrame:
    """Expected units per store and coming day.

    ``units`` has StoreID, dateInFormat and the day's units. Each store gets its own
    least-squares model of trend, season and weekday; days without a row count as
    days without sales. A task holds one store's days at a time.
    """
    start, end, first, last = (np.datetime64(d) for d in (*history, *coming))
    past, future = np.arange(start, end + 1), np.arange(first, last + 1)
    effects, ahead = demand_effects(past, start, end), demand_effects(future, start, end)
    middle = effects.mean(axis=0)
    effects, ahead = effects - middle, ahead - middle
    # The same for all stores: it turns a store's daily units into its effects.
    solve = np.linalg.solve(effects.T @ effects + CAUTION * np.eye(effects.shape[1]), effects.T)
    dates = [str(d) for d in future]

    def one(rows: pd.DataFrame) -> pd.DataFrame:
        sold = np.zeros(len(past))
        rows_with_sales = rows.dropna(subset=["dateInFormat"])
        at = (rows_with_sales["dateInFormat"].to_numpy("datetime64[D]") - start).astype(int)
        sold[at] = rows_with_sales["units"]
        level = sold.mean()
        return pd.DataFrame({"StoreID": rows["StoreID"].iloc[0], "dateInFormat": dates,
                             "forecast": np.maximum(level + ahead @ (solve @ (sold - level)), 0.0)})

    return (stores.join(units, "StoreID", "left").groupBy("StoreID")
            .applyInPandas(one, "StoreID bigint, dateInFormat string, forecast double"))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected units of every store on each day of the coming quarter, from two
    years of sales; the forecast table is replaced."""
    sales = dated_sales(spark, source_dir).where(F.col("dateInFormat").between(*HISTORY))
    units = sales.groupBy("StoreID", "dateInFormat").agg(F.sum("Quantity").alias("units"))
    stores = cleaned(spark, source_dir, "store").select("StoreID").distinct()
    return Copies(spark, output_path(spark, source_dir, "tables/store_demand")).replace_table(
        forecast_days(units, stores, HISTORY, COMING))


def compare_with_sales(forecasts: DataFrame, requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Saved forecasts against the units sold in each request's slot (store,
    product, date and part of day), per store and category."""
    slot = ["StoreID", "SKU", "dateInFormat", "HourOfDay"]
    actual = (sales.select(*slot, "Quantity").dropna(subset=slot).groupBy(*slot)
              .agg(F.sum("Quantity").alias("actual")))
    # A request sent twice has equal forecasts; one row of each keeps the requests' count.
    named = ["RequestID", "StoreID", "SKU", "Date", "Time"]
    saved = forecasts.groupBy(*named).agg(F.max("prediction").alias("prediction")).alias("f")
    calendar = calendar_columns()
    asked = requests.select(*named, "Category", *[calendar[c].alias(c) for c in ("dateInFormat", "HourOfDay")]).alias("r")
    same = F.col("r.RequestID") == F.col("f.RequestID")
    for c in named[1:]:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
    matched = (asked.join(saved, same, "left").select("r.*", "f.prediction").join(actual, slot, "left"))
    has_slot = F.col("dateInFormat").isNotNull() & F.col("HourOfDay").isNotNull()
    forecast = F.when(has_slot, F.col("prediction"))
    sold = F.when(has_slot, F.coalesce("actual", F.lit(0)))
    return matched.groupBy("StoreID", "Category").agg(
        F.count("*").alias("requests"), F.count_if(has_slot).alias("slots"), F.count("actual").alias("sold"),
        F.sum(forecast).alias("forecast_units"), F.sum(sold).cast("bigint").alias("actual_units"),
        F.avg(F.abs(forecast - sold)).alias("mae"), F.avg(forecast - sold).alias("bias"))


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the saved request forecasts compare with what was sold later."""
    return compare_with_sales(saved_forecasts(spark, source_dir), raw(spark, source_dir, "forecast_requests"),
                              dated_sales(spark, source_dir, "later_pos"))


def demand_and_stock(forecasts: DataFrame, supply: DataFrame) -> DataFrame:
    """Per store and product: requests, forecast units and units of its supply that are
    not sold yet, each 0 without records."""
    key = ["StoreID", "SKU"]
    demand = forecasts.groupBy(*key).agg(F.count("*").alias("requests"), F.sum("prediction").alias("forecast_units"))
    left = supply.groupBy(*key).agg(
        F.sum(F.col("ProductionVolumes").cast("bigint") - F.col("NumberOfProductsSold")).alias("left"))
    return demand.join(left, key, "full").select(
        *key, F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
        F.greatest(F.coalesce("left", F.lit(0)), F.lit(0)).cast("bigint").alias("unsold_units"))


def plan_replenishment(forecasts: DataFrame, supply: DataFrame, inventory: DataFrame) -> DataFrame:
    """Forecast demand per requested store and product less what is left of its
    supply, with the suppliers that the stocking list names for it."""
    key = ["StoreID", "SKU"]
    suppliers = inventory.groupBy(*key).agg(F.sort_array(F.collect_set("SupplierID")).alias("listed"))
    return (demand_and_stock(forecasts, supply).where("requests > 0").join(suppliers, key, "left")
            .select(*key, "requests", "forecast_units", "unsold_units",
                    F.greatest(F.col("forecast_units") - F.col("unsold_units"), F.lit(0.0)).alias("shortfall"),
                    F.coalesce("listed", F.array().cast("array<bigint>")).alias("suppliers")))


def replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each store will lack of each requested product, and who can supply it."""
    return plan_replenishment(saved_forecasts(spark, source_dir), cleaned(spark, source_dir, "supply_chain"),
                              cleaned(spark, source_dir, "inventory"))


def plan_transfers(stock: DataFrame) -> DataFrame:
    """Moves of spare units to stores that will lack them, as (SKU, from_store,
    to_store, units).

    ``stock`` has StoreID, SKU, forecast_units and unsold_units. For each product the
    spare units of all stores are laid end to end, and so are the missing ones. Where
    either line passes from one store to the next, a move ends; what both lines cover
    is moved. So each move but the last uses up a store's spare or missing units.
    """
    spare = F.greatest(F.least(F.floor(F.col("unsold_units") - F.col("forecast_units")), F.col("unsold_units")), F.lit(0))
    missing = F.greatest(F.ceil(F.col("forecast_units") - F.col("unsold_units")), F.lit(0))
    sides = stock.select("SKU", "StoreID", (spare > 0).alias("gives"), F.greatest(spare, missing).alias("n")).where("n > 0")
    line = Window.partitionBy("SKU", "gives").orderBy("StoreID").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.withColumn("end", F.sum("n").over(line)).groupBy("SKU", "end").agg(
        F.max(F.when(F.col("gives"), F.col("StoreID"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.col("StoreID"))).alias("taker"))
    onward = Window.partitionBy("SKU").orderBy("end")
    rest = onward.rowsBetween(0, Window.unboundedFollowing)
    # Beyond the end of the shorter line one side is missing, and nothing is moved.
    return ends.select(
        "SKU", F.first("giver", ignorenulls=True).over(rest).alias("from_store"),
        F.first("taker", ignorenulls=True).over(rest).alias("to_store"),
        (F.col("end") - F.coalesce(F.lag("end").over(onward), F.lit(0))).cast("bigint").alias("units")
    ).where("from_store IS NOT NULL AND to_store IS NOT NULL")


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which stores send unsold units to stores that will run short of the same
    product; the plan is replaced."""
    stock = demand_and_stock(saved_forecasts(spark, source_dir), cleaned(spark, source_dir, "supply_chain"))
    return Copies(spark, output_path(spark, source_dir, "tables/stock_transfers")).replace_table(plan_transfers(stock))


def outage_impact(forecasts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per supplier: the store and product pairs it supplies, those that no other
    supplier serves, and the demand forecast for the latter."""
    key = ["StoreID", "SKU"]
    listed = inventory.select(*key, "SupplierID").distinct()
    alone = listed.groupBy(*key).agg(F.count("*").alias("n"), F.min("SupplierID").alias("SupplierID")).where("n = 1").drop("n")
    only_source = (listed.groupBy("SKU").agg((F.min("SupplierID") == F.max("SupplierID")).alias("irreplaceable")))
    demand = forecasts.groupBy(*key).agg(F.count("*").alias("requests"), F.sum("prediction").alias("forecast_units"))
    dependent = (alone.join(only_source, "SKU").join(demand, key, "left").groupBy("SupplierID")
                 .agg(F.count("*").alias("dependent"), F.countDistinct("StoreID").alias("stores"),
                      F.count_if("irreplaceable").alias("irreplaceable"), F.sum("requests").alias("requests"),
                      F.sum("forecast_units").alias("forecast_units")))
    return (listed.groupBy("SupplierID").agg(F.count("*").alias("supplied")).join(dependent, "SupplierID", "left")
            .fillna(0).select("SupplierID", "supplied", "dependent", "stores", "irreplaceable", "requests", "forecast_units"))


def supplier_outage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What would run short if a supplier stopped delivering."""
    return outage_impact(saved_forecasts(spark, source_dir), cleaned(spark, source_dir, "inventory"))

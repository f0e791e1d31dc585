"""Attach store, place and product attributes to facts.

All joins are inner equi-joins on one shared column: unmatched facts drop
out, and a dimension key with several cleaned rows multiplies its facts, as
the cleaned dimensions define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns
from tillcast.operators.joins import bounded, join_dimension


def _join(fact: DataFrame, dim: DataFrame, key: str, sized: bool) -> DataFrame:
    return fact.join(dim, key) if sized else join_dimension(fact, dim, key)


def enrich_sales(calendar_pos: DataFrame, store: DataFrame, locations: DataFrame,
                 dims_sized: bool = False) -> DataFrame:
    """Sales with the store's LocationID and Address, then its geography.

    Columns: LocationID, StoreID, the other sale and calendar columns,
    Address, Location, Region, State, Zip, Country. With ``dims_sized`` the
    caller has already chosen each dimension's join strategy (see
    ``tillcast.plans.prepare.dimension``); otherwise each is counted here.
    """
    with_store = _join(calendar_pos, store, "StoreID", dims_sized)
    return _join(with_store, locations, "LocationID", dims_sized)


def enrich_supply(supply: DataFrame, locations: DataFrame, product: DataFrame,
                  dims_sized: bool = False) -> DataFrame:
    """Supply records with geography by their own LocationID, then the product
    name. The product's Category is not carried; the record keeps its own."""
    with_place = _join(supply, locations, "LocationID", dims_sized)
    return _join(with_place, product.drop("Category"), "SKU", dims_sized)


def first_places(locations: DataFrame) -> DataFrame:
    """One row per LocationID: the place of the smallest Location text when an id
    names several."""
    return (locations.where(F.col("LocationID").isNotNull()).groupBy("LocationID")
            .agg(F.min(F.struct("Location", "Region", "State", "Zip")).alias("p"))
            .select("LocationID", "p.Location", "p.Region", "p.State", "p.Zip"))


def first_names(product: DataFrame) -> DataFrame:
    """One row per SKU with its smallest ProductName."""
    return product.groupBy("SKU").agg(F.min("ProductName").alias("ProductName"))


def store_places(store: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per cleaned StoreID: its smallest LocationID (then smallest
    Address) and that place's Location, Region, State and Zip (the smallest
    Location text when an id names several). Missing parts are null."""
    first_store = (store.groupBy("StoreID")
                   .agg(F.min(F.struct("LocationID", "Address")).alias("s"))
                   .select("StoreID", F.col("s.LocationID").alias("LocationID")))
    return first_store.join(bounded(first_places(locations)), "LocationID", "left")


def enrich_requests(requests: DataFrame, store: DataFrame, locations: DataFrame) -> DataFrame:
    """Each forecast request once, with calendar fields and its store's place.

    Columns: RequestID, StoreID, SKU, Category, Year, Mon, Qtr, DayOfWeek, H,
    HourOfDay, LocationID, Location, Region, State, Zip.
    """
    cal = calendar_columns()
    places = store_places(store, locations)
    with_cal = requests.select(
        "RequestID", "StoreID", "SKU", "Category",
        *[cal[c].alias(c) for c in ("Year", "Mon", "Qtr", "DayOfWeek", "H", "HourOfDay")],
        "Date", "Time")
    joined = with_cal.join(bounded(places), "StoreID", "left")
    return joined.select("RequestID", "StoreID", "SKU", "Category", "Year", "Mon", "Qtr",
                         "DayOfWeek", "H", "HourOfDay", "LocationID", "Location", "Region",
                         "State", "Zip", "Date", "Time")

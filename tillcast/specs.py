"""Declared layout of every input table.

A ``TableSpec`` holds what differs between the inputs: declared column types,
the columns a row must have, the key that identifies a row after cleaning and
the order that picks which of several rows with one key survives. The
cleaning, loading and counting code is shared and reads only these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    key: tuple[str, ...]
    keep_order: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()

POS = TableSpec(
    "pos",
    _schema(("StoreID", L), ("SKU", S), ("Category", S), ("Quantity", I), ("Date", S),
            ("Time", S), ("LoadedAt", TS)),
    required=("StoreID", "SKU", "Quantity", "Date", "Time"),
    key=("StoreID", "SKU", "Quantity", "Date", "Time"),
    keep_order=("Category", "LoadedAt"),
)

#: Till lines uploaded after the forecast requests, for comparing forecasts with sales.
LATER_POS = replace(POS, name="later_pos")

INVENTORY = TableSpec(
    "inventory",
    _schema(("SKU", S), ("ProductName", S), ("StoreID", L), ("SupplierID", L)),
    required=("SKU", "StoreID", "SupplierID"),
    key=("SKU", "ProductName", "StoreID", "SupplierID"),
)

SUPPLY_CHAIN = TableSpec(
    "supply_chain",
    _schema(("SKU", S), ("StoreID", L), ("SupplierID", L), ("LocationID", I), ("Category", S),
            ("Costs", D), ("ProductionVolumes", I), ("NumberOfProductsSold", I)),
    required=("SKU", "StoreID", "SupplierID", "LocationID"),
    key=("SKU", "StoreID", "SupplierID", "LocationID"),
    keep_order=("Category", "Costs", "ProductionVolumes", "NumberOfProductsSold"),
)

PRODUCT = TableSpec(
    "product",
    _schema(("SKU", S), ("ProductName", S), ("Category", S)),
    required=("SKU", "ProductName", "Category"),
    key=("SKU", "ProductName", "Category"),
)

STORE = TableSpec(
    "store",
    _schema(("StoreID", L), ("LocationID", I), ("Address", S)),
    required=("StoreID", "LocationID", "Address"),
    key=("StoreID", "LocationID", "Address"),
)

LOCATIONS = TableSpec(
    "locations",
    _schema(("LocationID", I), ("Location", S), ("Region", S), ("State", S), ("Zip", S),
            ("Country", S)),
    required=("Location", "Region", "State", "Zip", "Country"),
    key=("Location", "Region", "State", "Zip", "Country"),
    keep_order=("LocationID",),
)

FORECAST_REQUESTS = TableSpec(
    "forecast_requests",
    _schema(("RequestID", L), ("StoreID", L), ("SKU", S), ("Category", S), ("Date", S),
            ("Time", S), ("RequestedAt", TS)),
    required=("RequestID",),
    key=("RequestID",),
)

INPUTS = {s.name: s for s in (POS, INVENTORY, SUPPLY_CHAIN, PRODUCT, STORE, LOCATIONS)}
ALL_TABLES = dict(INPUTS, later_pos=LATER_POS, forecast_requests=FORECAST_REQUESTS)

"""Compare a Spark query with its DuckDB SQL over the same Parquet tables."""

import math

import duckdb

TABLES = ("pos", "inventory", "supply_chain", "product", "store", "locations", "forecast_requests", "later_pos")


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def same_result(df, con, sql):
    got = canon(tuple(r) for r in df.collect())
    res = con.execute(sql)
    exp = canon(res.fetchall())
    cols = [d[0] for d in res.description]
    return df.columns == cols and got == exp, (df.columns, cols, len(got), len(exp))

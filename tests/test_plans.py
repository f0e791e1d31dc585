"""Physical plans: dimensions are broadcast only within the row bound, and
the result does not depend on the join strategy."""

from sqlcheck import canon
from tillcast.plans import sales


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_broadcast_within_bound_and_shuffle_beyond(spark, sf001):
    small = sales.units_by_region_period_daypart(spark, sf001)
    rows_small = canon(small.collect())
    assert "BroadcastHashJoin" in _plan(small)
    spark.conf.set("spark.tillcast.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = sales.units_by_region_period_daypart(spark, sf001)
        plan = _plan(big)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert canon(big.collect()) == rows_small
    finally:
        spark.conf.unset("spark.tillcast.broadcastMaxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_reports_prune_columns_at_the_scan(spark, sf001):
    plan = _plan(sales.units_by_region_period_daypart(spark, sf001))
    assert "ReadSchema: struct<StoreID:bigint,SKU:string,Quantity:int,Date:string,Time:string>" in plan


def test_top_per_group_equals_a_full_ranking(spark):
    import random
    from pyspark.sql import functions as F
    from tillcast.plans.sales import top_per_group
    rng = random.Random(3)
    # Made-up sales: one hot group, many small ones, ties on units, and a null group.
    rows = [("hot", f"S{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{j}", f"S{i}", rng.randint(0, 5)) for j in range(20) for i in range(rng.randint(1, 15))]
    rows += [(None, "S1", 3), (None, "S2", 3)]
    df = spark.createDataFrame(rows, "g string, sku string, units int")
    got = {(r["g"], r["rank"], r["sku"], r["units"])
           for r in top_per_group(df, "g", [F.col("units").desc(), F.col("sku").asc()], 10, buckets=7).collect()}
    want = set()
    by = {}
    for g, sku, u in rows:
        by.setdefault(g, []).append((sku, u))
    for g, items in by.items():
        for rank, (sku, u) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:10], 1):
            want.add((g, rank, sku, u))
    assert got == want


def test_region_rollup_levels_sum_to_total(spark, sf001):
    rows = sales.units_region_rollup(spark, sf001).collect()
    total = [r["units"] for r in rows if r["level"] == 3]
    assert len(total) == 1
    for level in (0, 1, 2):
        assert sum(r["units"] for r in rows if r["level"] == level) == total[0]


def test_daypart_shares_sum_to_one(spark, sf001):
    by_store = {}
    for r in sales.daypart_share_by_store(spark, sf001).collect():
        if r["share"] is not None:
            by_store[r["StoreID"]] = by_store.get(r["StoreID"], 0.0) + r["share"]
    assert by_store and all(abs(v - 1.0) < 1e-9 for v in by_store.values())

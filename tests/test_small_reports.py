"""Estimates and previews against exact answers over the same tables."""

from collections import Counter

from tillcast.plans import approx, sales
from tillcast.plans.prepare import cleaned, enriched_sales


def test_distinct_products_are_close(spark, sf01):
    exact = {}
    for r in cleaned(spark, sf01, "pos").select("StoreID", "SKU").distinct().collect():
        exact[r["StoreID"]] = exact.get(r["StoreID"], 0) + 1
    got = {r[0]: r[1] for r in approx.approx_distinct_skus_per_store(spark, sf01).collect()}
    assert set(got) == set(exact) and all(abs(got[s] - n) <= max(1, 0.05 * n) for s, n in exact.items())


def test_quantiles_lie_near_their_rank(spark, sf01):
    lines = {}
    for r in enriched_sales(spark, sf01).select("Category", "Quantity").collect():
        lines.setdefault(r["Category"], []).append(r["Quantity"])
    got = approx.approx_quantity_quantiles(spark, sf01).collect()
    assert {r["Category"] for r in got} == set(lines)
    for r in got:
        values = sorted(lines[r["Category"]])
        for share, value in zip((0.5, 0.9, 0.99), tuple(r)[-3:]):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            slack = len(values) / 1000 + 1
            assert below - slack <= share * len(values) <= upto + slack


def test_top_products_are_the_most_frequent(spark, sf01):
    counts = Counter(r["SKU"] for r in cleaned(spark, sf01, "pos").select("SKU").collect())
    got = approx.approx_top_skus(spark, sf01).collect()
    assert sorted((tuple(r)[1] for r in got), reverse=True) == sorted(counts.values(), reverse=True)[:len(got)]
    assert all(counts[r["SKU"]] == tuple(r)[1] for r in got)


def test_preview_shows_enriched_rows(spark, sf001):
    full = enriched_sales(spark, sf001)
    got = sales.preview_enriched_sales(spark, sf001)
    columns = [c for c in got.columns if c in full.columns]
    assert columns and got.count() == min(1000, full.count())
    every = set(map(tuple, full.select(*columns).collect()))
    assert all(tuple(r) in every for r in got.select(*columns).collect())

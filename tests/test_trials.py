"""Models tried as they are used, and reports that read what was saved."""

import pytest

from tillcast.plans import features, prepare
from tillcast.plans.features import POS_CATEGORICALS
from tillcast.plans.prepare import  enriched_supply
from tillcast.sources.copies import Copies


def _refuse_to_prepare_known_sales(monkeypatch):
    dated = prepare.dated_sales

    def only_later(spark, source_dir, table="pos"):
        assert table != "pos", "known sales were prepared again"
        return dated(spark, source_dir, table)

    monkeypatch.setattr(prepare, "dated_sales", only_later)


def test_copies_keep_the_committed_one_when_a_run_stops(spark, scratch_dir):
    copies = Copies(spark, f"{scratch_dir}/table")
    assert copies.current() is None
    copies.replace_table(spark.range(3), "first")

    def stop(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped before the commit")

    with pytest.raises(RuntimeError):
        copies.replace(stop)
    assert spark.read.parquet(copies.current("first")).count() == 3 and copies.current("other") is None
    for n in (4, 5):
        assert copies.replace_table(spark.range(n)).count() == n


def test_encoded_sales_have_one_entry_for_each_level_with_a_slot(spark, sf001):
    rows = features.pos_feature_rows(spark, sf001).collect()
    counts = {c: {} for c in POS_CATEGORICALS}
    for r in rows:
        for c in POS_CATEGORICALS:
            counts[c][str(r[c])] = counts[c].get(str(r[c]), 0) + 1
    slots = {}
    for c in POS_CATEGORICALS:
        for level in sorted(counts[c], key=lambda v: (-counts[c][v], v.encode()))[:-1]:
            slots[c, level] = len(slots)
    carried = ["StoreID", "SKU", "Quantity", "Date", "Time", "LocationID", "Address"]
    want = sorted((*[r[c] for c in carried], slots[c, str(r[c])], 1.0) for r in rows for c in POS_CATEGORICALS if (c, str(r[c])) in slots)
    assert sorted(map(tuple, features.encode_pos_features(spark, sf001).collect())) == want

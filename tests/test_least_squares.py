"""Least squares with a wide category, against a dense solver on a small made-up table."""

import numpy as np
import pytest

from tillcast.operators import least_squares
from tillcast.operators.encoding import coded_rows


def test_wide_category_is_solved_exactly(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "ROWS_PER_TASK", 150)  # the first item's rows lie in several tasks
    draw = np.random.default_rng(5)
    rows = [("i0" if k % 2 else f"i{draw.integers(60)}", int(draw.integers(4)), f"p{draw.integers(7)}", float(draw.normal(50, 9)))
            for k in range(3000)]
    rows = [(i, s, p, f"r{int(p[1:]) // 3}", x, len(i) + 3.0 * s + int(p[1:]) % 3 - 0.2 * x + float(draw.normal())) for i, s, p, x in rows]
    table = spark.createDataFrame(rows, "item string, store int, place string, region string, x double, y double")
    coded, layout = coded_rows(table, ["store", "item", "place", "region"], ["x"], "y")
    fit = least_squares.fit_least_squares(coded, layout)
    dense = np.array([[1.0, *[float(str(r[c]) == level) for c, levels in zip((1, 0, 2, 3), layout.labels) for level in levels[:-1]], r[4]]
                      for r in rows])
    y = np.array([r[5] for r in rows])
    best = dense @ np.linalg.lstsq(dense, y, rcond=None)[0]
    got = {(r["item"], r["x"]): r["prediction"] for r in fit.transform(table).collect()}
    assert [got[r[0], r[4]] for r in rows] == pytest.approx(best.tolist(), abs=1e-6)
    scale = dense[:, 1:].std(axis=0, ddof=1)
    assert fit.intercept + (dense[:, 1:] / scale) @ fit.coefficients.toArray() == pytest.approx(best, abs=1e-6)
    assert len(layout.names) == len(fit.coefficients)
    unseen = spark.createDataFrame([("new", 1, "p1", "r0", 50.0, 0.0), (layout.labels[1][-1], 1, "p1", "r0", 50.0, 0.0)], table.schema)
    assert len({r["prediction"] for r in fit.transform(unseen).collect()}) == 1

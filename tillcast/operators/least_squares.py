"""Exact least squares with one category of very many levels.

Solving for all levels at once needs a matrix with the square of their number, and
descending to the solution needs hundreds of passes over the rows. But once the other
weights are known, the weight of a level is the mean of what they leave unexplained in its
rows. So the means of the widest category are taken out first, the remaining equations,
which are few, are solved exactly, and one more pass gives each level its weight.

Rows are dealt by level and then by content, so a level with very many rows is shared by
several tasks; the sums of such levels are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.encoding import OneHotLayout, level_text
from tillcast.operators.joins import join_dimension

ROWS_PER_TASK = 500_000
LEVELS_AT_ONCE = 1_000
#: Directions that explain less than this share of the strongest one count as none.
SMALLEST = 1e-11


@dataclass
class LinearFit:
    """A linear model: weights of the scaled slots, and what each level adds to a forecast."""
    layout: OneHotLayout
    intercept: float
    coefficients: DenseVector
    effects: list[np.ndarray]
    slopes: list[float]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``. Unseen levels count as the last level."""
        total = F.lit(self.intercept)
        kept = [F.col(f"`{c}`") for c in rows.columns]
        for i, (c, levels, effect) in enumerate(zip(self.layout.columns, self.layout.labels, self.effects)):
            known = rows.sparkSession.createDataFrame(pa.table({f"__txt_{i}": pa.array(levels, pa.string()), f"__add_{i}": effect}))
            rows = join_dimension(rows.withColumn(f"__txt_{i}", level_text(c)), known, f"__txt_{i}", "left")
            total += F.coalesce(f"__add_{i}", F.lit(0.0))
        for c, slope in zip(self.layout.numerics, self.slopes):
            total += F.col(c).cast("double") * slope
        return rows.select(*kept, total.alias("prediction"))


def narrow_levels(layout: OneHotLayout) -> int:
    """Levels of all categories but the widest."""
    sizes = [len(levels) for levels in layout.labels]
    return sum(sizes) - max(sizes)


@dataclass(frozen=True)
class _Columns:
    """Where each category and number stands in the equations: all levels but those of
    the ``wide`` category, the numbers, the label and a one."""
    wide: int
    sizes: list[int]
    means: np.ndarray
    scales: np.ndarray

    @property
    def narrow(self) -> list[tuple[int, int, int]]:
        """Category, first place and number of levels."""
        found, at = [], 0
        for j, size in enumerate(self.sizes):
            if j != self.wide:
                found.append((j, at, size))
                at += size
        return found

    @property
    def levels(self) -> int:
        return sum(self.sizes) - self.sizes[self.wide]

    def read(self, batches: Iterator[pa.RecordBatch]):
        """Level of the wide category, levels of the others, and centred and scaled
        numbers with the label and a one, in the order of the wide levels."""
        table = pa.Table.from_batches(batches)
        level = table[f"c{self.wide}"].to_numpy()
        order = np.argsort(level, kind="stable")
        numbers = np.stack([table[c].to_numpy()[order] for c in [f"x{i}" for i in range(len(self.means) - 1)] + ["label"]], 1)
        numbers = np.column_stack([(numbers - self.means) / self.scales, np.ones(len(order))])
        return level[order], [table[f"c{j}"].to_numpy()[order] for j, _, _ in self.narrow], numbers


def _entries(i, j, value) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.asarray(i, np.int64)), pa.array(np.asarray(j, np.int64)),
                            pa.array(np.asarray(value, float))], names=["i", "j", "value"])


def _products(columns: _Columns):
    """Sums of products of all columns within the levels of the wide category. Row -1 holds
    the plain sums; the rows after the last column hold those of levels that other tasks may
    have rows of as well."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        level, codes, numbers = columns.read(batches)
        first, size = columns.levels, columns.levels + numbers.shape[1]
        total = np.zeros((size, size))
        for a, (_, at, n) in enumerate(columns.narrow):
            for b, (_, to, m) in enumerate(columns.narrow[:a + 1]):
                both = np.bincount(codes[a].astype(np.int64) * m + codes[b], minlength=n * m).reshape(n, m)
                total[at:at + n, to:to + m], total[to:to + m, at:at + n] = both, both.T
            for v in range(numbers.shape[1]):
                total[at:at + n, first + v] = total[first + v, at:at + n] = np.bincount(codes[a], numbers[:, v], n)
        total[first:, first:] = numbers.T @ numbers
        yield _entries(np.full(size, -1), np.arange(size), total[-1])
        starts = np.append(np.flatnonzero(np.diff(level, prepend=-1)), len(level))
        for k in range(0, len(starts) - 1, LEVELS_AT_ONCE):
            ends = starts[k:k + LEVELS_AT_ONCE + 1]
            rows, groups = slice(ends[0], ends[-1]), len(ends) - 1
            group = np.repeat(np.arange(groups), np.diff(ends))
            of_level = np.zeros((groups, size))
            for (_, at, n), code in zip(columns.narrow, codes):
                of_level[:, at:at + n] = np.bincount(group * n + code[rows], minlength=groups * n).reshape(groups, n)
            of_level[:, first:] = np.add.reduceat(numbers[rows], ends[:-1] - ends[0])
            shared = np.isin(level[ends[:-1]], level[[0, -1]])
            whole = of_level[~shared]
            total -= (whole / whole[:, -1:]).T @ whole
            for at in np.flatnonzero(shared):
                yield _entries(np.full(size, size + level[ends[at]]), np.arange(size), of_level[at])
        i, j = np.nonzero(np.triu(total))
        yield _entries(i, j, total[i, j])

    return sums


def _left_over(columns: _Columns, weights: np.ndarray):
    """Per level of the wide category its rows (0) and the sum of what ``weights`` don't explain (1)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        level, codes, numbers = columns.read(batches)
        left = numbers[:, -2] - numbers[:, :-2] @ weights[columns.levels:]
        for (_, at, _), code in zip(columns.narrow, codes):
            left -= weights[at + code]
        starts = np.flatnonzero(np.diff(level, prepend=-1))
        for j, value in enumerate((np.diff(starts, append=len(level)), np.add.reduceat(left, starts))):
            yield _entries(level[starts], np.full(len(starts), j), value)

    return sums


def _summed(rows: DataFrame, sums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = rows.mapInArrow(sums, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    return tuple(found[c].to_numpy() for c in ("i", "j", "value"))


def _solved(i: np.ndarray, j: np.ndarray, value: np.ndarray, columns: _Columns) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all columns before the label, and their standard deviations."""
    first = columns.levels
    size = first + len(columns.means) + 1
    total, plain = np.zeros((size, size)), np.zeros(size)
    inner = (i >= 0) & (i < size)
    total[i[inner], j[inner]] = value[inner]
    total = np.triu(total) + np.triu(total, 1).T
    plain[j[i < 0]] = value[i < 0]
    shared, at = np.unique(i[i >= size], return_inverse=True)
    of_level = np.zeros((len(shared), size))
    of_level[at, j[i >= size]] = value[i >= size]
    total -= (of_level / of_level[:, -1:]).T @ of_level
    n, spread = plain[-1], np.ones(size - 2)
    spread[:first] = np.sqrt(plain[:first] * (n - plain[:first]) / (n * max(n - 1, 1)))
    # The last level of a category has no slot.
    free = np.setdiff1d(np.flatnonzero(spread), [start + levels - 1 for _, start, levels in columns.narrow])
    strength, ways = np.linalg.eigh(total[np.ix_(free, free)] / np.outer(spread[free], spread[free]))
    use = strength > SMALLEST * n
    weights = np.zeros(size - 2)
    weights[free] = ways[:, use] @ ((ways[:, use].T @ (total[free, -2] / spread[free])) / strength[use]) / spread[free]
    return weights, spread


def fit_least_squares(coded: DataFrame, layout: OneHotLayout) -> LinearFit:
    """The unpenalised least-squares fit with intercept of ``label`` on the slots of
    ``layout``, from rows as :func:`tillcast.operators.encoding.coded_rows` gives them."""
    numbers = [f"x{i}" for i in range(len(layout.numerics))] + ["label"]
    known = coded.agg(F.count("*"), *[F.avg(c) for c in numbers], *[F.stddev_samp(c) for c in numbers]).first()
    n, means, scales = known[0], np.array(known[1:len(numbers) + 1]), np.array(known[len(numbers) + 1:], float)
    sizes = [len(levels) for levels in layout.labels]
    columns = _Columns(int(np.argmax(sizes)), sizes, means, np.where(scales > 0, scales, 1.0))
    tasks = max(coded.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    dealt = coded.repartitionByRange(tasks, f"c{columns.wide}", "row").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights, spread = _solved(*_summed(dealt, _products(columns)), columns)
        level, j, value = _summed(dealt, _left_over(columns, weights))
    finally:
        dealt.unpersist()
    rows, left = (np.zeros(sizes[columns.wide]) for _ in range(2))
    rows[level[j == 0]], left[level[j == 1]] = value[j == 0], value[j == 1]
    means_of_levels = left / rows
    # Everything was measured in standard deviations of the label.
    unit = columns.scales[-1]
    effects, spreads = [np.zeros(0)] * len(sizes), [np.zeros(0)] * len(sizes)
    for c, at, size in columns.narrow:
        effects[c], spreads[c] = weights[at:at + size] * unit, spread[at:at + size]
    effects[columns.wide] = (means_of_levels - means_of_levels[-1]) * unit
    spreads[columns.wide] = np.sqrt(rows * (n - rows) / (n * max(n - 1, 1)))
    slopes = weights[columns.levels:] * unit / columns.scales[:-1]
    intercept = means[-1] + means_of_levels[-1] * unit - slopes @ means[:-1]
    scaled = [(e * s)[:-1] for e, s in zip(effects, spreads)] + [weights[columns.levels:] * unit]
    return LinearFit(layout, float(intercept), DenseVector(np.concatenate(scaled)), effects, slopes.tolist())

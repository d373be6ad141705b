"""Minimum covariance determinant estimates for many groups at once, with built-in functions only.

The estimate is the mean and covariance of that half of a group whose covariance has the smallest
determinant, so outliers can't pull it towards themselves. It is found by the concentration steps of
Rousseeuw and Van Driessen (1999): take the half nearest to the estimate, estimate anew, and repeat.
A least spread per feature is added, as in the regularised estimator of Boudt et al. (2020), since a
feature that is 0 in most rows, or a large group of copies, would make the covariance singular.

A step is one aggregation over all rows, of their moments per narrow ring of distance. No group is
ever sorted or gathered, so its size doesn't matter.
"""

import math
from collections.abc import Iterable, Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from ordermill.functions.sql import named_columns
from ordermill.llm.frames import materialize_compacted
from ordermill.operators.skew import join_lookup

_BINS_PER_LOG_UNIT = 16
_MAX_ITERATIONS = 25

# The steps end when none lowers the logarithm of a determinant by this much.
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the series of the incomplete gamma function."""
    half = value / 2
    powers = (degrees / 2 + n for n in range(1000))
    return sum(math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in powers)


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


class RobustCovariance:
    """The estimator for the feature columns that `least_spreads` names, on a share `support`."""

    def __init__(self, least_spreads: Mapping[str, float], support: float = 0.5):
        self.spreads = dict(least_spreads)
        self.support = support
        self.features = list(least_spreads)
        self.size = len(self.features)
        self.pairs = list(combinations_with_replacement(range(self.size), 2))
        # The inner part of a normal distribution is narrower than the whole by this factor.
        edge = chi_square_quantile(support, self.size)
        self.widening = support / chi_square_cdf(edge, self.size + 2)

    def fit(self, points: DataFrame, key: str) -> DataFrame:
        """Per `key` the `centre`, the `precision` matrix by rows, and the `log_det` reached."""
        n_groups = points.select(key).distinct().count()
        models = materialize_compacted(self._starts(points, key), n_groups)
        for _ in range(_MAX_ITERATIONS):
            models = materialize_compacted(
                self._concentrate(points, models, key), n_groups
            )
            if models.where(
                f"coalesce(gain > {_CONVERGENCE_TOLERANCE}, true)"
            ).isEmpty():
                break
        best = named_columns(best="min(struct(log_det, start, centre, precision))")
        chosen = models.groupBy(key).agg(*best)
        return chosen.select(key, "best.centre", "best.precision", "best.log_det")

    def squared_distance(self) -> str:
        """SQL for a row's squared Mahalanobis distance, given the columns of its estimate."""
        offsets = [f"({name} - centre[{i}])" for i, name in enumerate(self.features)]
        return " + ".join(
            f"{1 + (i != j)} * precision[{i * self.size + j}] * {offsets[i]} * {offsets[j]}"
            for i, j in self.pairs
        )

    def _starts(self, points: DataFrame, key: str) -> DataFrame:
        """Two guesses: the plain estimate, and the medians with the least spreads."""
        # Rounding leaves few distinct values, so an exact median needs little memory.
        medians = (
            f"median(round({x} / {s / 8}D)) * {s / 8}D" for x, s in self.spreads.items()
        )
        sums = points.groupBy(key).agg(
            *named_columns(self._moments(), medians=_array_sql(medians))
        )
        guesses = f"""stack(2, 0, {self._mean()}, {self._covariance(1)},
            1, medians, {self._covariance(0)}) AS (start, centre, covariance)"""
        return self._inverted(
            sums.selectExpr(key, guesses), key, log_det="double(NULL)"
        )

    def _concentrate(self, points: DataFrame, models: DataFrame, key: str) -> DataFrame:
        ring = f"floor({_BINS_PER_LOG_UNIT} * ln(0.01 + {self.squared_distance()}))"
        measured = join_lookup(points, models, [key], self.features, "inner")
        rings = measured.groupBy(key, "start", "log_det", *named_columns(ring=ring))
        rings = rings.agg(*named_columns(self._moments())).withColumnRenamed(
            "log_det", "before"
        )
        group = f"PARTITION BY {key}, start"
        room = f"{self.support}D * sum(n) OVER ({group}) - sum(n) OVER ({group} ORDER BY ring) + n"
        shared = rings.selectExpr("*", f"greatest(0, least(1, ({room}) / n)) AS inside")
        inner = named_columns(
            {moment: f"sum(inside * {moment})" for moment in self._moments()}
        )
        estimate = named_columns(
            centre=self._mean(), covariance=self._covariance(self.widening)
        )
        sums = shared.groupBy(key, "start", "before").agg(*inner).select("*", *estimate)
        return self._inverted(
            sums, key, log_det="swept.log_det", gain="before - swept.log_det"
        )

    def _moments(self) -> dict[str, str]:
        x = self.features
        firsts = {f"sum_{i}": f"sum({name})" for i, name in enumerate(x)}
        seconds = {f"sum_{i}_{j}": f"sum({x[i]} * {x[j]})" for i, j in self.pairs}
        return {"n": "count(*)", **firsts, **seconds}

    def _mean(self) -> str:
        return _array_sql(f"sum_{i} / n" for i in range(self.size))

    def _covariance(self, factor: float) -> str:
        return _array_sql(
            f"{factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
            f" + {spread**2 * (i == j)}D"
            for i, spread in enumerate(self.spreads.values())
            for j in range(self.size)
        )

    def _inverted(self, estimates: DataFrame, key: str, **more: str) -> DataFrame:
        """Sweeping all pivots leaves the negated inverse, and they multiply to the determinant."""
        p = self.size
        row = f"int(at DIV {p})"
        column = f"at % {p}"
        pivot = f"m.cells[k * {p + 1}]"
        cell = f"""CASE WHEN at = k * {p + 1} THEN -1 / cell
            WHEN k IN ({row}, {column}) THEN cell / {pivot}
            ELSE cell - m.cells[{row} * {p} + k] * m.cells[k * {p} + {column}] / {pivot} END"""
        swept = f"""aggregate(sequence(0, {p - 1}), struct(covariance AS cells, 0D AS log_det),
            (m, k) -> struct(transform(m.cells, (cell, at) -> {cell}) AS cells,
                             m.log_det + ln({pivot}) AS log_det)) AS swept"""
        results = named_columns(
            precision="transform(swept.cells, cell -> -cell)", **more
        )
        return estimates.selectExpr("*", swept).select(key, "start", "centre", *results)


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"

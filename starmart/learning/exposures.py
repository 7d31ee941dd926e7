"""Jointly fit any number of factors to daily totals without collecting the factors to the driver.

Ridge regression depends on its features only through the day-by-day Gram matrix. Spark computes this
matrix, whose size is bounded by the calendar. Fitting the daily model to its principal components gives
an equivalent fit, which is joined back to produce per-factor estimates.

Exposures are constant over intervals of days, so they are stored as interval edges: `factor`, `day`,
`sign` and `exposure`. Days are zero-based. The sign is -1 on an interval's first day and 1 on the day
after its last, so a sum over a factor's days becomes a signed sum of running totals.
"""

from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.learning.daily_model import fit_daily_model

# Eigenvalues at or below this fraction of the largest are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


def with_running_totals(
    edges: DataFrame, series: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add a signed running total per daily series. Summing it over an interval's two edges gives the interval total."""
    totals = np.pad(
        np.cumsum(list(series.values()), axis=1, dtype=float), ((0, 0), (1, 0))
    )
    schema = ", ".join(["day int", *(f"{name} double" for name in series)])
    totals_by_day = edges.sparkSession.createDataFrame(
        [(day, *row) for day, row in enumerate(totals.T.tolist())], schema
    )
    return edges.join(F.broadcast(totals_by_day), "day").withColumns(
        {name: F.col("sign") * F.col(name) for name in series}
    )


@dataclass(frozen=True)
class Exposures:
    """The interval edges of all factors, with the principal components of their exposures and the baseline features."""

    edges: DataFrame
    # Maps each edge day to the days that have an edge for any of the same factors.
    partners: dict[int, array]
    axes: np.ndarray

    @classmethod
    def of(cls, edges: DataFrame, baseline: np.ndarray) -> Self:
        """Compute the principal components from the exposures' Gram matrix and `baseline` (one feature row per day)."""
        gram_entries = (
            _pairs(edges, step=_exposure_delta())
            .groupBy("day", "other_day")
            .agg(F.expr("sum(step * other_step) AS total"))
        )
        # Safe to collect: at most one row per day.
        rows = sorted(
            gram_entries.groupBy("day")
            .agg(*map(F.collect_list, ["other_day", "total"]))
            .collect()
        )
        days = np.array([row.day for row in rows], int)
        gram_matrix = np.zeros((len(rows), len(rows)))
        for i, (_, other_days, totals) in enumerate(rows):
            gram_matrix[i, np.searchsorted(days, other_days)] = totals
        delta_axes = _scaled_axes(*np.linalg.eigh(gram_matrix))
        deltas = np.zeros((len(baseline) + 1, delta_axes.shape[1]))
        deltas[days] = delta_axes
        axes, singular_values, _ = np.linalg.svd(
            np.column_stack([deltas.cumsum(axis=0)[:-1], baseline]), full_matrices=False
        )
        return cls(
            edges,
            {day: array("i", other_days) for day, other_days, _ in rows},
            _scaled_axes(singular_values**2, axes),
        )

    def resolutions(self) -> DataFrame:
        """Return the `resolution` of each `factor`: the share of its effect attributed to it and not to other factors."""
        inverse = self._inverse()
        pairs = self._weighed(
            _pairs(self.edges, step=_exposure_delta()), {"overlap": (inverse, inverse)}
        )
        return pairs.groupBy("factor").agg(
            F.expr("sum(step * other_step * overlap) AS resolution")
        )

    def effects(self, totals: np.ndarray, baseline_counts: np.ndarray) -> DataFrame:
        """Estimate each factor's contribution to the sum of `totals` (`extra`) and its delta-method standard `error`."""
        model = fit_daily_model(self.axes, totals, baseline_counts)
        inverse = self._inverse()
        expected = model.predict(self.axes)
        edges = with_running_totals(
            self.edges, {"expected": expected, "pull": inverse @ model.coefficients}
        )
        coefficient = F.sum(F.col("exposure") * F.col("pull")).over(
            Window.partitionBy("factor")
        )
        edges = edges.withColumn("caused", -F.expm1(-coefficient * F.col("exposure")))
        estimates = edges.groupBy("factor").agg(
            F.expr("sum(caused * expected) AS extra"),
            F.expr("sum((1 - caused) * exposure * expected) AS slope"),
        )

        jacobian = expected[:, None] * self.axes
        cross_covariance = jacobian @ model.covariance
        weights = {
            "of_days": (cross_covariance, jacobian),
            "of_both": (cross_covariance, inverse),
            "of_factor": (inverse @ model.covariance, inverse),
            "overlap": (inverse, inverse),
        }
        pairs = self._weighed(
            _pairs(edges, step=_exposure_delta(), gain=F.col("sign") * F.col("caused")),
            weights,
        )
        variances = pairs.groupBy("factor").agg(
            F.expr("sum(gain * other_gain * of_days) AS of_days"),
            F.expr("sum(gain * other_step * of_both) AS of_both"),
            F.expr("sum(step * other_step * of_factor) AS of_factor"),
            (
                F.expr("greatest(1 - sum(step * other_step * overlap), 0)")
                * model.prior_variance
            ).alias("unresolved"),
        )
        standard_error = "sqrt(abs(of_days + 2 * slope * of_both + slope * slope * (of_factor + unresolved))) AS error"
        return estimates.join(variances, "factor").selectExpr(
            "factor", "extra", standard_error
        )

    def _inverse(self) -> np.ndarray:
        return self.axes / (self.axes**2).sum(axis=0)

    def _weighed(
        self, pairs: DataFrame, weights: Mapping[str, tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Join edge pairs to the 2D running totals of day-by-day matrices, each factored as `left @ right.T`."""
        columns = []
        for matrices in weights.values():
            left, right = (
                np.pad(matrix.cumsum(axis=0), ((1, 0), (0, 0))) for matrix in matrices
            )
            totals = (
                np.einsum("ij,j->i", right[other_days], left[day])
                for day, other_days in self.partners.items()
            )
            columns.append([array("d", day_totals.tobytes()) for day_totals in totals])
        schema = ", ".join(
            [
                "day int, other_day array<int>",
                *(f"{name} array<double>" for name in weights),
            ]
        )
        rows = list(zip(self.partners, self.partners.values(), *columns))
        weights_by_day = pairs.sparkSession.createDataFrame(
            rows, schema, verifySchema=False
        )
        return pairs.join(
            weights_by_day.select("day", F.inline(F.arrays_zip("other_day", *weights))),
            ["day", "other_day"],
        )


def _scaled_axes(eigenvalues: np.ndarray, eigenvectors: np.ndarray) -> np.ndarray:
    is_nonzero = eigenvalues > _ROUNDING_TOLERANCE * eigenvalues.max(initial=0)
    return eigenvectors[:, is_nonzero] * np.sqrt(eigenvalues[is_nonzero])


def _exposure_delta() -> Column:
    return F.col("sign") * F.col("exposure")


def _pairs(edges: DataFrame, **values: Column) -> DataFrame:
    """Self-join edges on `factor`, returning the day and `values` from both sides."""
    projected = edges.select(
        "factor", "day", *(value.alias(name) for name, value in values.items())
    )
    return projected.join(
        projected.withColumnsRenamed(
            {name: f"other_{name}" for name in ("day", *values)}
        ),
        "factor",
    )

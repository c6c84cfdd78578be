"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated subset of a group's points, which
makes it robust to outliers. It is initialised from medians and quartiles (Hubert et al., 2012) and
refined by concentration steps (Rousseeuw and Van Driessen, 1999): refit to the points nearest under
the current estimate until the determinant converges. Ridge regularisation keeps the covariance
invertible when most points have the same value in a coordinate (Boudt et al., 2020).

Each step is one aggregation over all points. It sums their moments in narrow distance bins (shells)
with map-side partial aggregation, so a task never receives more than a few hundred rows per group.
"""

from collections.abc import Sequence
from functools import partial, reduce
from math import sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.llm.batches import map_slices
from bankstrata.operators.joins import join_lookup
from bankstrata.scratch import materialise_counted, materialise_observed

# An estimate takes under a kilobyte for up to ten dimensions.
MAX_BROADCAST_GROUPS = 20_000

_SHELLS_PER_DOUBLING = 32
_OUTERMOST_SHELL = 512
# An estimate has converged once a step lowers its log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.004
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitener array<double>, log_determinant double"
)


class Estimates(NamedTuple):
    """A lookup table of `group` and `estimate`, with an upper bound on its row count."""

    table: DataFrame
    groups: int

    def attach(self, rows: DataFrame, how: str) -> DataFrame:
        """Join rows to the `estimate` of their `group`."""
        if self.groups <= MAX_BROADCAST_GROUPS:
            return rows.join(F.broadcast(self.table), "group", how)
        return join_lookup(rows, self.table, ["group"], how)


def quantise(value: Column) -> Column:
    """Round to the nearest 1/1024, which bounds the memory for quartiles and makes sums exact."""
    return F.rint(value * 1024) / 1024


def fit_estimates(
    points: DataFrame, ridge: Sequence[float], support: float, min_points: Column
) -> Estimates:
    """Fit an estimate for every `group` with at least `min_points` points.

    The coordinates of each `point` must already be rounded with `quantise`. `support` is the
    fraction of points to fit. The squares of `ridge` are added to the variances.
    """
    if not 0.5 <= support < 1 or min(ridge) <= 0:
        raise ValueError(
            "The support must be at least 0.5 and below 1, and the ridge positive"
        )
    size = len(ridge)
    active, num_groups = materialise_counted(
        _compute_initial_estimates(points, ridge, min_points)
    )
    refit = partial(_refit, ridge=np.array(ridge), support=support)
    terms = ["1D", *(f"point[{i}]" for i in range(size))]
    sums = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(size + 1))
    )
    shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(1 + squared_distance(size)))

    converged = [active.limit(0)]
    num_active = num_groups
    while num_active:
        shells = (
            Estimates(active, num_active)
            .attach(points, "inner")
            .groupBy(
                "group",
                F.col("estimate.log_determinant").alias("before"),
                F.least(shell, F.lit(_OUTERMOST_SHELL)).alias("shell"),
            )
            .agg(F.expr(f"array({sums})").alias("moments"))
            .groupBy("group", "before")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
        )
        estimate = map_slices(
            points.sparkSession, refit, F.flatten("shells.moments"), _ESTIMATE_SCHEMA
        )
        improved = (
            F.col("estimate.log_determinant") < F.col("before") - _CONVERGENCE_TOLERANCE
        )
        updated, metrics = materialise_observed(
            shells.select("group", "before", estimate.alias("estimate")),
            moved=F.count_if(improved),
        )
        converged.append(updated.filter(~improved).drop("before"))
        active = updated.filter(improved).drop("before")
        num_active = metrics["moved"]
    return Estimates(reduce(DataFrame.unionByName, converged), num_groups)


def squared_distance(size: int) -> Column:
    """Compute the squared Mahalanobis distance of a `size`-dimensional `point` from `estimate`."""

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"estimate.whitener[{row * size + i}] * (point[{i}] - estimate.centre[{i}])"
            for i in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in range(size))
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Approximate a quantile of the chi-squared distribution with `dof` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to cbrt(chi-squared / `dof`) (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, sqrt(variance))


def _compute_initial_estimates(
    points: DataFrame, ridge: Sequence[float], min_points: Column
) -> DataFrame:
    axes = range(len(ridge))
    quartiles = [F.percentile(F.col("point")[i], [0.25, 0.5, 0.75]) for i in axes]
    scales = [
        F.hypot((q[2] - q[0]) / _NORMAL_IQR, min_scale)
        for q, min_scale in zip(quartiles, ridge)
    ]
    diagonal = [1 / scales[i] if i == j else F.lit(0.0) for i in axes for j in axes]
    estimate = F.struct(
        F.array(*(q[1] for q in quartiles)).alias("centre"),
        F.array(*diagonal).alias("whitener"),
        F.lit(float("inf")).alias("log_determinant"),
    )
    group_stats = points.groupBy("group").agg(
        estimate.alias("estimate"), F.count("*").alias("size")
    )
    return group_stats.filter(F.col("size") >= min_points).drop("size")


def _refit(groups: pa.ListArray, ridge: np.ndarray, support: float) -> pa.Array:
    """Refit each group's estimate from its per-shell moments, ordered by increasing distance."""
    size = len(ridge)
    tril_idx = np.tril_indices(size + 1)
    # Consistency correction: truncating a normal distribution shrinks its variance by this factor.
    cutoff = chi_squared_quantile(support, size) / (size + 2)
    shrinkage = _wilson_hilferty_distribution(size + 2).cdf(cutoff ** (1 / 3)) / support
    estimates = []
    for group in groups:
        shells = group.values.to_numpy().reshape(-1, len(tril_idx[0]))
        counts = shells[:, 0]
        support_size = np.ceil(support * counts.sum())
        # The shell on the boundary of the support gets a fractional weight.
        weights = np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
        moments = np.zeros((size + 1, size + 1))
        moments[tril_idx] = moments.T[tril_idx] = weights @ shells / support_size
        centre = moments[0, 1:]
        covariance = (moments[1:, 1:] - np.outer(centre, centre)) / shrinkage + np.diag(
            ridge**2
        )
        cholesky_factor = np.linalg.cholesky(covariance)
        estimates.append(
            {
                "centre": centre.tolist(),
                "whitener": np.linalg.inv(cholesky_factor).ravel().tolist(),
                "log_determinant": 2 * np.log(cholesky_factor.diagonal()).sum(),
            }
        )
    return pa.Table.from_pylist(estimates).to_struct_array().combine_chunks()

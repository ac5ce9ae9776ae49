"""Minimum covariance determinant (MCD) estimation for many groups at once, using built-in Spark functions.

A concentration step (Rousseeuw and Van Driessen, 1999) replaces an estimate with the mean and covariance of the
points nearest to it. Points are pre-aggregated into narrow distance bins (shells) before the shuffle, so they need
no sorting and one large group costs no more than many small ones. Every step uses all points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_repeat,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from watchdesk.operators.joins import join_dimension
from watchdesk.runtime import ScratchSpace, with_computed_once

SHELLS_PER_NAT = 64
BINS_PER_MIN_SCALE = 4
LOG_DETERMINANT_TOLERANCE = 0.01
MAX_STEPS = 50
NORMAL_IQR = 1.349


def estimate_robust_covariance(
    points: DataFrame,
    min_scales: Sequence[float],
    scratch: ScratchSpace,
    support: float = 0.75,
) -> DataFrame:
    """Return ``size``, ``center`` and ``precision`` (inverse covariance) of the vectors ``x`` for each ``group``.

    Searches for the ``support`` fraction of each group whose covariance has the smallest determinant, using both a
    classical and a robust initialization. The squares of ``min_scales`` are added to the covariance diagonal, which
    keeps it invertible when a coordinate is constant or the group is very small (Boudt et al., 2020).
    """
    step = _ConcentrationStep(min_scales, support)
    estimates = scratch.keep(
        _compute_initial_estimates(points, min_scales), "estimates"
    )
    for _ in range(MAX_STEPS):
        estimates = scratch.keep(step.apply(points, estimates), "estimates")
        if estimates.filter(col("improvement") > LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    best_estimate = F.min(
        struct("log_determinant", "start", "size", "center", "precision")
    ).alias("best")
    return (
        estimates.groupBy("group")
        .agg(best_estimate)
        .select("group", "best.size", "best.center", "best.precision")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def _compute_initial_estimates(
    points: DataFrame, min_scales: Sequence[float]
) -> DataFrame:
    """Compute two diagonal initial estimates (mean/variance and median/IQR) from per-coordinate histograms."""
    value = col("value")
    count = col("count")
    min_scale = lit(list(min_scales))[col("axis")]
    binned_value = (
        F.round(value / min_scale * BINS_PER_MIN_SCALE) * min_scale / BINS_PER_MIN_SCALE
    )
    coordinates = points.select("group", posexplode("x").alias("axis", "value"))
    histogram = coordinates.groupBy(
        "group", "axis", binned_value.alias("value")
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    cumulative_df = histogram.withColumn(
        "reached",
        F.sum(count).over(axis_window.orderBy(value)) / F.sum(count).over(axis_window),
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("reached") >= probability, value))

    def build_estimate(name: str, center: Column, variance: Column) -> Column:
        return struct(
            lit(name).alias("start"),
            center.alias("center"),
            (1 / (variance + min_scale**2)).alias("weight"),
        )

    def build_diagonal_row(axis_estimate: Column) -> Column:
        return array_insert(
            array_repeat(lit(0.0), len(min_scales) - 1),
            axis_estimate["axis"] + 1,
            axis_estimate["weight"],
        )

    mean = F.sum(count * value) / F.sum(count)
    initial_estimates = array(
        build_estimate("mean", mean, F.sum(count * value**2) / F.sum(count) - mean**2),
        build_estimate(
            "median",
            quantile(0.5),
            ((quantile(0.75) - quantile(0.25)) / NORMAL_IQR) ** 2,
        ),
    )
    return (
        cumulative_df.groupBy("group", "axis")
        .agg(F.sum(count).alias("size"), initial_estimates.alias("both"))
        .select("group", "axis", "size", inline("both"))
        .groupBy("group", "size", "start")
        .agg(sort_array(collect_list(struct("axis", "center", "weight"))).alias("axes"))
        .withColumn("precision", flatten(transform("axes", build_diagonal_row)))
        .select(
            "group",
            "size",
            "start",
            "axes.center",
            "precision",
            lit(math.inf).alias("log_determinant"),
        )
    )


class _ConcentrationStep:
    """A concentration step (C-step) whose column expressions are built once and reused across iterations."""

    def __init__(self, min_scales: Sequence[float], support: float) -> None:
        axes = range(len(min_scales))
        self.estimate = ["group", "start", "size", "log_determinant"]
        self.shell = floor(
            log1p(squared_mahalanobis_distance(len(axes))) * SHELLS_PER_NAT
        ).alias("shell")

        moments = {f"m{i}": f"x[{i}]" for i in axes}
        moments |= {
            f"m{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        self.sums = [expr(f"sum({value}) AS {name}") for name, value in moments.items()]
        self.means = [
            expr(f"sum(share * {name}) / sum(share * points) AS {name}")
            for name in moments
        ]

        # Distances within a shell are treated as ties, so the shell at the support cutoff gets a fractional weight.
        n_closer_points = F.sum("points").over(
            Window.partitionBy("group", "start").orderBy("shell")
        ) - col("points")
        shell_weight = (ceil(col("size") * support) - n_closer_points) / col("points")
        self.share = greatest(lit(0.0), least(lit(1.0), shell_weight))

        correction = _consistency_factor(len(axes), support)
        covariance = [
            expr(
                f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * min_scales[i] ** 2}D"
            )
            for i, j in product(axes, axes)
        ]
        self.center = array(*(f"m{i}" for i in axes)).alias("center")
        self.inverted = _invert_matrix(array(*covariance), len(axes)).alias("inverted")

    def apply(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        joined_df = join_dimension(points, estimates, "group", "inner")
        shells_df = joined_df.groupBy(*self.estimate, self.shell).agg(
            F.count("*").alias("points"), *self.sums
        )
        moments_df = (
            shells_df.withColumn("share", self.share)
            .groupBy(*self.estimate)
            .agg(*self.means)
        )
        return with_computed_once(moments_df, self.inverted).select(
            "group",
            "start",
            "size",
            self.center,
            col("inverted.matrix").alias("precision"),
            "inverted.log_determinant",
            (col("log_determinant") - col("inverted.log_determinant")).alias(
                "improvement"
            ),
        )


def _invert_matrix(matrix: Column, dimensions: int) -> Column:
    """Invert a row-major positive definite matrix by Gauss-Jordan elimination; the pivots give its log determinant."""

    def build_state(entries: Column, log_determinant: Column) -> Column:
        return struct(entries.alias("matrix"), log_determinant.alias("log_determinant"))

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * dimensions + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i = (index / dimensions).cast("int")
            j = index % dimensions
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, entry / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry
                    - entries[i * dimensions + k] * entries[k * dimensions + j] / pivot
                )
            )

        return build_state(
            transform(entries, update_entry), acc["log_determinant"] + log(pivot)
        )

    return aggregate(
        lit(list(range(dimensions))), build_state(matrix, lit(0.0)), eliminate
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    normal = NormalDist()
    quantile_variance = 2 / (9 * dimensions)
    cdf_variance = 2 / (9 * (dimensions + 2))
    quantile = (
        dimensions
        * (
            1
            - quantile_variance
            + normal.inv_cdf(support) * math.sqrt(quantile_variance)
        )
        ** 3
    )
    return support / normal.cdf(
        ((quantile / (dimensions + 2)) ** (1 / 3) - 1 + cdf_variance)
        / math.sqrt(cdf_variance)
    )

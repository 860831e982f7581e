"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): select the points
closest to the current estimate and refit. Two initializations run in parallel, and the result with
the smaller determinant is kept.

Each step is one pass over all points. Moments are aggregated into narrow distance bins, so a group
of any size is reduced to a bounded number of rows before the shuffle. The closest bins form the
support, with the boundary bin weighted proportionally.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsift.operators.skew import salted_join
from regsift.workspace import materialize

SUPPORT_FRACTION = 0.5
BINS_PER_DOUBLING = 8
MIN_SQUARED_DISTANCE = 1e-4
TOLERANCE = 0.01
MAX_ITERATIONS = 30
BROADCAST_ESTIMATES = 50_000

log = logging.getLogger(__name__)


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    shapes = (degrees_of_freedom / 2 + term for term in range(400))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the squared Mahalanobis distance that encloses the given probability mass of a normal distribution."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if _chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``estimate``."""
    whitened_exprs = [
        " + ".join(
            f"estimate.whitening[{i}][{j}] * (point[{j}] - estimate.centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def with_estimates(
    df: DataFrame, estimates: DataFrame, count: int, how: str
) -> DataFrame:
    """Join to at most ``count`` estimates on ``scope``, using a broadcast join if ``count`` is small, else a salted join."""
    if count <= BROADCAST_ESTIMATES:
        return df.join(F.broadcast(estimates), "scope", how)
    return salted_join(df, estimates, ["scope"], how)


def _moment_expressions(dimensions: int) -> dict[str, str]:
    products = {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i in range(dimensions)
        for j in range(i + 1)
    }
    return {f"m{i}": f"point[{i}]" for i in range(dimensions)} | products


def _estimate_from_moments(
    means: DataFrame, min_stddevs: Sequence[float], consistency_factor: float
) -> DataFrame:
    """Replace the moment columns with an ``estimate`` struct: mean, inverse Cholesky factor and log determinant."""
    axes = range(len(min_stddevs))
    passthrough_columns = [
        name
        for name in means.columns
        if name not in _moment_expressions(len(min_stddevs))
    ]
    cholesky_exprs = {}
    for i in axes:
        for j in range(i + 1):
            covariance = f"{consistency_factor}D * (m{i}_{j} - m{i} * m{j}) + {min_stddevs[i] ** 2 * (i == j)}D"
            residual = " - ".join(
                [covariance, *[f"l{i}_{k} * l{j}_{k}" for k in range(j)]]
            )
            cholesky_exprs[f"l{i}_{j}"] = (
                f"sqrt({residual})" if i == j else f"({residual}) / l{j}_{j}"
            )
        for j in range(i + 1):
            residual = " - ".join(
                [str(int(i == j)), *[f"l{i}_{k} * w{k}_{j}" for k in range(j, i)]]
            )
            cholesky_exprs[f"w{i}_{j}"] = f"({residual}) / l{i}_{i}"
    estimate = F.struct(
        F.array(*[f"m{i}" for i in axes]).alias("centre"),
        F.array(*[F.array(*[f"w{i}_{j}" for j in range(i + 1)]) for i in axes]).alias(
            "whitening"
        ),
        sum(2 * F.log(f"l{i}_{i}") for i in axes).alias("log_determinant"),
    )
    factorized = means.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in cholesky_exprs.items()]
    )
    return factorized.select(*passthrough_columns, estimate.alias("estimate"))


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float], min_points: int
) -> DataFrame:
    """Return two initial estimates per group: the empirical one, and one at the medians with minimum variances."""
    moments = _moment_expressions(len(min_stddevs))
    # Round to bound the number of distinct values that the exact median has to track.
    medians = [
        F.median(F.round(F.col("point")[i] / scale, 1)) * scale
        for i, scale in enumerate(min_stddevs)
    ]
    empirical_moments = F.struct(
        *[F.avg(F.expr(term)).alias(name) for name, term in moments.items()]
    )
    groups = points.groupBy("scope").agg(
        F.count("*").alias("members"),
        empirical_moments.alias("classical"),
        F.array(*medians).alias("point"),
    )
    median_moments = F.struct(
        *[F.expr(term).alias(name) for name, term in moments.items()]
    )
    initial_moments = groups.filter(F.col("members") >= min_points).select(
        "scope",
        "members",
        F.posexplode(F.array("classical", median_moments)).alias("start", "means"),
    )
    return _estimate_from_moments(
        initial_moments.select("scope", "members", "start", "means.*"), min_stddevs, 1.0
    )


def _run_concentration_step(
    points_with_estimates: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Refit on the closest half of each group's points, keeping the old log determinant as ``previous``."""
    dimensions = len(min_stddevs)
    group_keys = ["scope", "members", "start", "previous"]
    moments = _moment_expressions(dimensions)
    distance_bin = F.floor(
        BINS_PER_DOUBLING * F.log2(squared_distance(dimensions) + MIN_SQUARED_DISTANCE)
    )
    bins = (
        points_with_estimates.withColumns(
            {"ring": distance_bin, "previous": F.col("estimate.log_determinant")}
        )
        .groupBy(*group_keys, "ring")
        .agg(
            F.count("*").alias("points"),
            *[F.sum(F.expr(term)).alias(name) for name, term in moments.items()],
        )
    )
    preceding_count = F.sum("points").over(
        Window.partitionBy("scope", "start").orderBy("ring")
    ) - F.col("points")
    bin_weight = F.least(
        (SUPPORT_FRACTION * F.col("members") - preceding_count) / F.col("points"),
        F.lit(1.0),
    )
    support = (
        bins.withColumn("share", bin_weight).filter("share > 0").groupBy(*group_keys)
    )
    means = support.agg(
        *[
            F.expr(f"sum(share * {name}) / sum(share * points) AS {name}")
            for name in moments
        ]
    )
    # Consistency correction: the central half of a normal distribution underestimates covariance by a known factor.
    consistency_factor = SUPPORT_FRACTION / _chi_square_cdf(
        chi_square_quantile(SUPPORT_FRACTION, dimensions), dimensions + 2
    )
    return _estimate_from_moments(means, min_stddevs, consistency_factor)


def fit(points: DataFrame, min_stddevs: Sequence[float], min_points: int) -> DataFrame:
    """Fit and materialize an ``estimate`` for each ``scope`` with at least ``min_points`` distinct ``point`` arrays.

    Points are deduplicated, since a large set of duplicates has zero variance and would always
    minimize the determinant. ``min_stddevs`` holds each feature's minimum standard deviation. Their
    squares are added to the covariance diagonal to keep it nonsingular when most of a group shares a value.
    """
    points = materialize(points.select("scope", "point").distinct(), "points")
    estimates = materialize(
        _compute_initial_estimates(points, min_stddevs, min_points), "estimates"
    )
    num_estimates = estimates.count()
    for _ in range(MAX_ITERATIONS):
        estimates = materialize(
            _run_concentration_step(
                with_estimates(points, estimates, num_estimates, "inner"), min_stddevs
            ),
            "estimates",
        )
        if estimates.filter(
            f"abs(previous - estimate.log_determinant) > {TOLERANCE}"
        ).isEmpty():
            break
    else:
        log.warning(
            "some covariance estimates were still moving after %d steps", MAX_ITERATIONS
        )
    best_estimate = F.min_by("estimate", F.struct("estimate.log_determinant", "start"))
    return materialize(
        estimates.groupBy("scope").agg(best_estimate.alias("estimate")), "estimates"
    )

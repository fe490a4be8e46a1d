"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

A group's estimate is the mean and covariance of the most concentrated fraction of its rows. It is computed
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic initial estimates,
the mean and the median, and then reweighted. Each step is one pre-aggregated pass over the rows: moments
are summed per narrow distance bin, and the nearest bins that cover the support fraction give the next
estimate. No group is ever sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import LookupTable, union_by_name
from landfall.workspace import materialize, saved_steps

MAX_STEPS = 20
DISTANCE_BINS_PER_UNIT = 64
REWEIGHTING_QUANTILE = 0.975

# An estimate has converged once its log-determinant decreases by no more than this.
TOLERANCE = 0.01

# Features are quantized to 1/GRID of their resolution, which makes sums exact regardless of order.
GRID = 32


def chi_square_cdf(value: float, dof: int) -> float:
    shape, half = dof / 2, value / 2
    terms = range(int(3 * half) + 100)
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def with_robust_distance(
    df: DataFrame, resolutions: Mapping[str, float], support: float = 0.75
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from the robust estimate of its ``group``, an integer column.

    ``resolutions`` maps each feature column to its minimum standard deviation. The corresponding variance is
    added to every covariance matrix, keeping it nonsingular for tiny groups and near-constant features.
    ``support`` is the fraction of each group assumed to be inliers. Rows with a null feature are excluded from
    the estimate and get a null distance. ``df`` is scanned many times, so it should be materialized.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    space = _FeatureSpace(
        [F.rint(F.col(name) / unit * GRID) / GRID for name, unit in resolutions.items()]
    )
    points = df.select("group", *resolutions).dropna()
    with saved_steps(df.sparkSession) as save:
        models = save(space.starts(points))
        n_models = models.count()

        def with_distance(
            samples: DataFrame, estimates: DataFrame, how: str = "inner"
        ) -> DataFrame:
            return (
                LookupTable(estimates, n_models)
                .join(samples, ["group"], how)
                .withColumn("distance", space.distance())
            )

        history = []
        for _ in range(MAX_STEPS):
            history.append(
                save(space.concentrated(with_distance(points, models), support))
            )
            models = history[-1].filter(F.col("gain") > TOLERANCE)
            if models.isEmpty():
                break
        min_det_model = F.min(F.struct("log_det", "start", "center", "factor"))
        best_models = (
            union_by_name(*history).groupBy("group").agg(min_det_model.alias("model"))
        )
        cutoff = math.sqrt(chi_square_quantile(REWEIGHTING_QUANTILE, len(resolutions)))
        inliers = with_distance(points, best_models.select("group", "model.*")).filter(
            F.col("distance") <= cutoff
        )
        reweighted = space.estimated(
            inliers.groupBy("group").agg(*space.moments()), REWEIGHTING_QUANTILE
        )
        reweighted = materialize(reweighted.select("group", "center", "factor"))
    return with_distance(df, reweighted, "left").drop("center", "factor")


class _FeatureSpace:
    """Column expressions over feature vectors. An estimate is a ``center`` and the Cholesky ``factor`` of a
    covariance matrix, stored as its lower triangle in row-major order."""

    def __init__(self, features: list[Column]) -> None:
        self.features = features
        self.triangle = [(i, j) for i in range(len(features)) for j in range(i + 1)]
        self.summands = {
            "n": F.lit(1.0),
            **{f"sum_{i}": feature for i, feature in enumerate(features)},
            **{f"sum_{i}_{j}": features[i] * features[j] for i, j in self.triangle},
        }

    def moments(self) -> list[Column]:
        return [F.sum(summand).alias(name) for name, summand in self.summands.items()]

    def starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per group: the classical one, and the median with identity covariance.

        Quantizing the features bounds the median's aggregation state.
        """
        medians = F.array(*map(F.median, self.features)).alias("medians")
        classical = self.estimated(
            points.groupBy("group").agg(medians, *self.moments()), None
        )
        identity = F.array(*(F.lit(float(i == j)) for i, j in self.triangle))
        initial_estimates = F.array(
            F.struct(F.lit("mean").alias("start"), "center", "factor"),
            F.struct(
                F.lit("median").alias("start"),
                F.col("medians").alias("center"),
                identity.alias("factor"),
            ),
        )
        return classical.select(
            "group", F.inline(initial_estimates), F.lit(math.inf).alias("log_det")
        )

    def concentrated(self, distances: DataFrame, support: float) -> DataFrame:
        """Run one C-step, refitting on the nearest ``support`` fraction of each group.

        ``gain`` is the decrease in log-determinant.
        """
        keys = ["group", "start", "before"]
        distance_bin = F.floor(F.log1p("distance") * DISTANCE_BINS_PER_UNIT).alias(
            "ring"
        )
        bins = (
            distances.withColumnRenamed("log_det", "before")
            .groupBy(*keys, distance_bin)
            .agg(*self.moments())
        )
        window = Window.partitionBy(*keys)
        n_closer = F.sum("n").over(window.orderBy("ring")) - F.col("n")
        nearest_bins = bins.withColumn(
            "is_near", n_closer < support * F.sum("n").over(window)
        ).filter("is_near")
        sums = nearest_bins.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in self.summands)
        )
        gain = (F.col("before") - F.col("log_det")).alias("gain")
        return self.estimated(sums, support).select(
            "group", "start", "center", "factor", "log_det", gain
        )

    def estimated(self, sums: DataFrame, fraction: float | None) -> DataFrame:
        """Compute estimates from moments, corrected for a normal distribution truncated to its inner ``fraction``."""
        n_dims = len(self.features)
        correction = (
            fraction / chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)
            if fraction
            else 1.0
        )
        means = [F.col(f"sum_{i}") / F.col("n") for i in range(n_dims)]
        factor = {(i, j): F.col(f"factor_{i}_{j}") for i, j in self.triangle}
        for i, j in self.triangle:
            covariance = correction * (
                F.col(f"sum_{i}_{j}") / F.col("n") - means[i] * means[j]
            ) + float(i == j)
            residual = covariance - sum(factor[i, k] * factor[j, k] for k in range(j))
            sums = sums.withColumn(
                f"factor_{i}_{j}",
                F.sqrt(residual) if i == j else residual / factor[j, j],
            )
        log_det = 2 * sum(F.log(factor[i, i]) for i in range(n_dims))
        return sums.withColumns(
            {
                "center": F.array(*means),
                "factor": F.array(*factor.values()),
                "log_det": log_det,
            }
        )

    def distance(self) -> Column:
        factor = {
            cell: F.col("factor")[index] for index, cell in enumerate(self.triangle)
        }
        whitened: list[Column] = []
        for i, feature in enumerate(self.features):
            explained = sum(
                factor[i, j] * previous for j, previous in enumerate(whitened)
            )
            whitened.append((feature - F.col("center")[i] - explained) / factor[i, i])
        return F.sqrt(sum(F.pow(value, 2) for value in whitened))

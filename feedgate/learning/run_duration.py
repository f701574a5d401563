"""Predict load duration, for setting timeouts and detecting slow runs.

The model is a start-up time plus a time per row, scaled by a per-feed factor. Input sizes span orders of
magnitude and a few runs hang, so the regression minimises relative absolute error rather than squared error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.functions.times import utc_literal
from feedgate.monitoring.runs import FINISHED, RUN_KEY, runs
from feedgate.operators.joins import lookup_join
from feedgate.sources.scratch import snapshot
from feedgate.sources.tables import read_table

_REFITS = 3
_SHORTEST_SECONDS = 1.0
# Absolute residuals are floored at this fraction of the expected duration to keep the weights finite.
_SMALL_ERROR = 0.05
# Feed factors are shrunk towards 1 with a prior weight of this many runs. Each run's ratio is clipped to [1/e, e].
_PRIOR_RUNS, _LARGEST_LOG_RATIO = 5, 1.0


@dataclass(frozen=True)
class LinearModel:
    """Models duration in seconds as ``start_up + per_row * rows_read``, with non-negative coefficients."""

    start_up: float = 0.0
    per_row: float = 0.0

    def seconds(self) -> Column:
        return self.start_up + self.per_row * F.col("rows_read").cast("double")


def fit_linear_model(train_df: DataFrame) -> LinearModel:
    """Fit by iteratively reweighted least squares. Each iteration is a single aggregation of five sums."""
    seconds = F.col("seconds")
    model = _fit_weighted_least_squares(
        train_df, F.pow(F.greatest(seconds, F.lit(_SHORTEST_SECONDS)), -2)
    )
    for _ in range(_REFITS):
        expected = F.greatest(model.seconds(), F.lit(_SHORTEST_SECONDS))
        model = _fit_weighted_least_squares(
            train_df,
            1
            / (
                expected
                * F.greatest(F.abs(seconds - expected), _SMALL_ERROR * expected)
            ),
        )
    return model


def _fit_weighted_least_squares(train_df: DataFrame, weight: Column) -> LinearModel:
    x = F.col("rows_read").cast("double")
    y = F.col("seconds")
    total_weight, *sums = train_df.agg(
        *[F.sum(weight * term) for term in (F.lit(1), x, y, x * x, x * y)]
    ).first()
    if not total_weight:
        return LinearModel()
    mean_x, mean_y, mean_xx, mean_xy = (value / total_weight for value in sums)
    variance = mean_xx - mean_x**2
    slope = (
        max((mean_xy - mean_x * mean_y) / variance, 0.0)
        if variance > 1e-9 * mean_xx
        else 0.0
    )
    return LinearModel(max(mean_y - slope * mean_x, 0.0), slope)


def feed_factors(train_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each feed's duration multiplier relative to the global model, shrunk towards 1 if it has few runs."""
    min_seconds = F.lit(_SHORTEST_SECONDS)
    max_log_ratio = F.lit(_LARGEST_LOG_RATIO)
    log_ratio = F.log(
        F.greatest("seconds", min_seconds) / F.greatest(model.seconds(), min_seconds)
    )
    clipped = F.greatest(F.least(log_ratio, max_log_ratio), -max_log_ratio)
    return train_df.groupBy("feed_id").agg(
        F.exp(F.sum(clipped) / (F.count("*") + _PRIOR_RUNS)).alias("factor")
    )


def learn_run_duration(
    spark: SparkSession, data_dir: str, learn_until: str = "2024-03-07"
) -> DataFrame:
    """Train on successful runs started before ``learn_until`` and predict later runs' durations from row counts."""
    successful_runs = runs(read_table(spark, data_dir, "audit_records")).filter(
        F.col("outcome") == FINISHED
    )
    is_past = (F.col("started_at") < utc_literal(learn_until)).alias("is_past")
    dataset = snapshot(
        successful_runs.dropna(subset=["rows_read"]).select(
            *RUN_KEY, "rows_read", "seconds", is_past
        )
    ).rows

    train_df = dataset.filter("is_past")
    model = fit_linear_model(train_df)
    test_df = lookup_join(
        dataset.filter("NOT is_past"),
        feed_factors(train_df, model),
        ["feed_id"],
        "left",
    )
    predicted = model.seconds() * F.coalesce("factor", F.lit(1.0))
    return test_df.select(
        *RUN_KEY, "rows_read", "seconds", predicted.alias("predicted_seconds")
    )

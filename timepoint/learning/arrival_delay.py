"""Prediction of a stop's final reported delay from its first published delay.

Publishers tend to underestimate how much more delay a trip will accumulate. The model learns how far
to extrapolate the delay growth observed within a snapshot.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    try_divide,
    when,
)

from timepoint.functions.clock import SECONDS_PER_HOUR, midnight_epoch
from timepoint.learning.linear import fit_linear_regression
from timepoint.predictions.punctuality import (
    MAX_VALID_DELAY_S,
    filter_valid_predictions,
)
from timepoint.schemas import RUN_KEY
from timepoint.session import materialize

_STOP_EVENT_KEY = [*RUN_KEY, "stop_sequence"]


def predict_final_delays(trip_updates: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on stop events first predicted before `train_before` (UTC), and predict the final delay of the rest."""
    examples = materialize(_build_examples(trip_updates))
    is_training = col("first_at") < midnight_epoch(train_before)
    correction = fit_linear_regression(
        examples.filter(is_training),
        _build_features(),
        col("final_delay") - col("first_delay"),
    )
    max_delay = lit(float(MAX_VALID_DELAY_S))
    predicted = greatest(-max_delay, least(max_delay, col("first_delay") + correction))
    return examples.filter(~is_training).select(
        *_STOP_EVENT_KEY,
        "first_delay",
        "final_delay",
        predicted.alias("predicted_delay"),
    )


def _build_examples(trip_updates: DataFrame) -> DataFrame:
    """Return the final delay and first-snapshot features of each stop event seen in multiple snapshots."""
    horizon = col("arrival_time") - col("feed_timestamp")
    trip_delay = col("trip_delay")
    predictions = (
        filter_valid_predictions(trip_updates)
        .groupBy("feed_timestamp", *_STOP_EVENT_KEY)
        .agg(
            F.max("arrival_delay").alias("delay"),
            F.max(
                when(
                    trip_delay.between(-MAX_VALID_DELAY_S, MAX_VALID_DELAY_S),
                    trip_delay,
                )
            ).alias("now"),
            F.max(when(horizon.between(0, SECONDS_PER_HOUR), horizon)).alias("horizon"),
        )
    )
    stop_window = Window.partitionBy("feed_timestamp", *RUN_KEY).orderBy(
        "stop_sequence"
    )
    full_window = stop_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearest_delay = first("delay").over(full_window)
    snapshot_features = {
        "growth_from_now": col("delay") - col("now"),
        "growth_from_nearest": col("delay") - nearest_delay,
        "growth_per_stop": try_divide(
            last("delay").over(full_window) - nearest_delay,
            count("*").over(full_window) - 1,
        ),
        "stops_ahead": row_number().over(stop_window),
    }
    return (
        predictions.withColumns(snapshot_features)
        .groupBy(*_STOP_EVENT_KEY)
        .agg(
            F.min("feed_timestamp").alias("first_at"),
            F.max("feed_timestamp").alias("last_at"),
            min_by("delay", "feed_timestamp").alias("first_delay"),
            max_by("delay", "feed_timestamp").alias("final_delay"),
            *[
                min_by(name, "feed_timestamp").alias(name)
                for name in [*snapshot_features, "horizon"]
            ],
        )
        .filter(col("last_at") > col("first_at"))
    )


def _build_features() -> list[Column]:
    """Build the feature columns. Snapshots with and without a current trip delay get separate coefficients."""
    has_trip_delay = isnotnull("growth_from_now")
    base_features = [
        "growth_from_nearest",
        "growth_per_stop",
        "first_delay",
        "stops_ahead",
        "horizon",
    ]
    return [
        col("growth_from_now"),
        has_trip_delay,
        isnull("horizon"),
        *[
            when(condition, col(name))
            for condition in (has_trip_delay, ~has_trip_delay)
            for name in base_features
        ],
    ]

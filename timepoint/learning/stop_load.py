"""Forecasting of vehicle occupancy at the next stop.

Load profiles along a trip are similar across routes, so one global regression models them. Each stop on a
route then gets its own correction, scaled by the run's peak load so far and shrunk towards zero when data is sparse.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from timepoint.functions.clock import midnight_epoch
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.learning.linear import fit_linear_regression
from timepoint.operators.joins import join_lookup
from timepoint.schemas import RUN_KEY
from timepoint.session import materialize

# Stop indices along a trip at which the piecewise linear coefficients can change slope.
_SPLINE_KNOTS = (2, 3, 4, 6, 8, 10, 13, 20, 40)
# Shrinkage prior: a stop's correction gets half weight when its training peak loads sum to this value.
_PRIOR_LOAD = 60


def predict_loads(positions: DataFrame, train_before: dt.date) -> DataFrame:
    """Train on stops reached before `train_before` (UTC), and forecast later loads from each run's earlier stops."""
    examples = materialize(_build_examples(positions))
    is_training = col("reached_at") < midnight_epoch(train_before)
    load_delta = col("actual_load") - col("previous_load")
    fitted = examples.withColumn(
        "usual_change",
        fit_linear_regression(
            examples.filter(is_training), _build_features(), load_delta
        ),
    )
    corrections = (
        fitted.filter(is_training)
        .groupBy("hop")
        .agg(
            (
                F.sum(load_delta - col("usual_change"))
                / (F.sum("peak_load") + _PRIOR_LOAD)
            ).alias("correction")
        )
    )
    correction = coalesce(col("correction") * col("peak_load"), lit(0))
    predicted = greatest(
        lit(0.0), col("previous_load") + col("usual_change") + correction
    )
    return join_lookup(
        fitted.filter(~is_training), corrections, ["hop"], "left"
    ).select(
        *RUN_KEY,
        "stop_sequence",
        "previous_load",
        "actual_load",
        predicted.alias("predicted_load")
    )


def _build_examples(positions: DataFrame) -> DataFrame:
    """Build one example per stop after a run's first. Load features use only earlier stops to avoid target leakage."""
    is_valid = all_not_null(*RUN_KEY, "current_stop_sequence") & (
        col("occupancy_percentage") >= 0
    )
    stop_visits = (
        positions.filter(is_valid & all_positive("timestamp"))
        .groupBy(*RUN_KEY, col("current_stop_sequence").alias("stop_sequence"))
        .agg(
            F.max("occupancy_percentage").alias("actual_load"),
            F.min("timestamp").alias("reached_at"),
            F.min(
                when(
                    all_not_null("route_id", "direction_id"),
                    xxhash64("route_id", "direction_id"),
                )
            ).alias("line"),
        )
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_key = xxhash64(
        "feed_base64",
        F.min("line").over(preceding_window),
        lag("stop_sequence").over(run_window),
        "stop_sequence",
    )
    return stop_visits.withColumns(
        {
            "place": row_number().over(run_window),
            "previous_load": lag("actual_load").over(run_window),
            "trend": lag("actual_load").over(run_window)
            - lag("actual_load", 2, 0).over(run_window),
            "peak_load": F.max("actual_load").over(preceding_window),
            "hop": segment_key,
        }
    ).filter(col("place") > 1)


def _build_features() -> list[Column]:
    """Build a linear spline basis over the stop index, plus its interactions with previous load, trend and peak."""
    ramps = [least(col("place"), lit(knot)) / knot for knot in _SPLINE_KNOTS]
    return [
        *ramps[1:],
        *[
            ramp * col(name)
            for ramp in ramps
            for name in ("previous_load", "trend", "peak_load")
        ],
    ]

"""Compare trip updates with vehicle positions from the same trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, floor, greatest, when

from timepoint.catalog.feeds import with_agency
from timepoint.functions.clock import epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null, is_at_stop
from timepoint.operators.joins import join_asof
from timepoint.schemas import AGENCY_RUN_KEY, RUN_KEY

# Lower bound of each prediction horizon band, and the exclusive upper bound of the last band.
HORIZON_BANDS_S = (0, 180, 360, 600, 900)
HORIZON_LIMIT_S = 1800


def compute_prediction_accuracy(
    trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute arrival prediction error per agency and horizon band (time from publication to observed arrival)."""
    stop_visit_key = [*AGENCY_RUN_KEY, "stop_sequence"]
    arrivals = (
        with_agency(
            positions.filter(
                is_at_stop() & all_not_null(*RUN_KEY, "current_stop_sequence")
            ),
            inventory,
        )
        .groupBy(*AGENCY_RUN_KEY, col("current_stop_sequence").alias("stop_sequence"))
        .agg(F.min("timestamp").alias("arrived_at"))
    )
    valid_updates = trip_updates.filter(
        all_not_null(*RUN_KEY, "stop_sequence")
        & all_positive("feed_timestamp", "arrival_time")
    )
    predictions = (
        with_agency(valid_updates, inventory)
        .select(*stop_visit_key, "feed_timestamp", "arrival_time")
        .distinct()
    )

    # Add a time bucket to the join key to limit skew when a stuck feed predicts the same stop visit for weeks.
    arrival_bucket = floor(col("arrived_at") / HORIZON_LIMIT_S)
    joined = predictions.withColumn(
        "slot", floor(col("feed_timestamp") / HORIZON_LIMIT_S)
    ).join(
        arrivals.withColumn("slot", explode(array(arrival_bucket - 1, arrival_bucket))),
        [*stop_visit_key, "slot"],
    )
    horizon = col("arrived_at") - col("feed_timestamp")
    horizon_band = greatest(
        *[when(horizon >= start, start) for start in HORIZON_BANDS_S]
    )
    error = col("arrival_time") - col("arrived_at")
    return (
        joined.filter((horizon >= 0) & (horizon < HORIZON_LIMIT_S))
        .groupBy("agency_id", horizon_band.alias("horizon_from_s"))
        .agg(
            count("*").alias("prediction_count"),
            avg(error).alias("mean_error_s"),
            avg(F.abs(error)).alias("mean_abs_error_s"),
            avg((F.abs(error) <= 60).cast("int")).alias("within_minute_share"),
        )
    )


def join_latest_delay(
    positions: DataFrame,
    trip_updates: DataFrame,
    inventory: DataFrame,
    max_age_s: int = 600,
) -> DataFrame:
    """As-of join each distinct position to its trip's latest published delay, looking back up to `max_age_s`."""
    distinct_positions = (
        with_agency(
            positions.filter(
                all_not_null(*RUN_KEY, "vehicle_id") & all_positive("timestamp")
            ),
            inventory,
        )
        .select(*AGENCY_RUN_KEY, "vehicle_id", "timestamp")
        .distinct()
    )
    delays = (
        with_agency(
            trip_updates.filter(
                all_not_null(*RUN_KEY, "trip_delay") & all_positive("feed_timestamp")
            ),
            inventory,
        )
        .groupBy(*AGENCY_RUN_KEY, "feed_timestamp")
        .agg(F.max("trip_delay").alias("trip_delay"))
    )
    return join_asof(
        distinct_positions,
        delays,
        AGENCY_RUN_KEY,
        "timestamp",
        "feed_timestamp",
        max_age_s,
    ).select(
        *AGENCY_RUN_KEY,
        "vehicle_id",
        epoch_to_timestamp("timestamp").alias("event_timestamp"),
        epoch_to_timestamp("feed_timestamp").alias("delay_published_at"),
        "trip_delay",
    )

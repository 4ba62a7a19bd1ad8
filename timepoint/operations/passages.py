"""Stop passage times, interpolated from the vehicle positions before and after each scheduled stop.

Interpolation does not require the feed's stop status, and also covers stops passed between two polls.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct, try_divide

from timepoint.catalog.feeds import with_agency
from timepoint.functions.clock import epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.functions.geo import distance_m, has_fix, on_globe
from timepoint.operators.copies import deduplicate_by_key
from timepoint.operators.joins import join_lookup
from timepoint.operators.scan import following, scan
from timepoint.schemas import AGENCY_RUN_KEY, RUN_KEY


def compute_stop_passages(
    positions: DataFrame, inventory: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return one row per run and scheduled stop passed, with the first matching leg and the time offset into it.

    A leg connects two consecutive positions and covers the stops from its start stop sequence (inclusive) to its
    end stop sequence (exclusive). Its duration is split in proportion to the stop's distances from the two endpoints.
    """
    valid_positions = positions.filter(
        all_not_null(*RUN_KEY, "current_stop_sequence")
        & all_positive("timestamp")
        & has_fix()
    )
    points = (
        with_agency(valid_positions, inventory)
        .groupBy("timestamp", *AGENCY_RUN_KEY)
        .agg(
            F.min(
                struct("current_stop_sequence", "latitude", "longitude", "timestamp")
            ).alias("start")
        )
    )
    start_seq = col("start.current_stop_sequence")
    end_seq = col("end.current_stop_sequence")
    legs = scan(
        points, AGENCY_RUN_KEY, ["timestamp"], {"end": following("start")}
    ).filter(start_seq < end_seq)

    trip_stops = stop_times.groupBy("agency_id", "trip_id").agg(
        collect_set(struct("stop_sequence", "stop_id")).alias("calls")
    )
    passed_stops = F.filter(
        "calls",
        lambda stop: (start_seq <= stop.stop_sequence) & (stop.stop_sequence < end_seq),
    )
    passages = join_lookup(legs, trip_stops, ["agency_id", "trip_id"]).select(
        *legs.columns, inline(passed_stops)
    )
    first_passages = deduplicate_by_key(
        passages, [*AGENCY_RUN_KEY, "stop_sequence"], ["timestamp"]
    )

    stop_locations = stops.filter(on_globe("stop_lat", "stop_lon")).select(
        "agency_id", "stop_id", "stop_lat", "stop_lon"
    )
    start_distance = distance_m(
        "stop_lat", "stop_lon", "start.latitude", "start.longitude"
    )
    end_distance = distance_m("stop_lat", "stop_lon", "end.latitude", "end.longitude")
    leg_duration = col("end.timestamp") - col("timestamp")
    return join_lookup(
        first_passages, stop_locations.distinct(), ["agency_id", "stop_id"], "left"
    ).select(
        *AGENCY_RUN_KEY,
        "stop_sequence",
        "stop_id",
        epoch_to_timestamp("timestamp").alias("leg_start"),
        leg_duration.alias("leg_s"),
        try_divide(leg_duration * start_distance, start_distance + end_distance).alias(
            "passed_after_s"
        ),
    )

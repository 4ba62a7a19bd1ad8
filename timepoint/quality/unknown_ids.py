"""Check the referential integrity of realtime feed ids against the agency's schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, when

from timepoint.catalog.feeds import with_agency
from timepoint.schemas import TRIP_ADDED

_REFERENCE_KEY = ["agency_id", "kind", "unknown_id"]


def find_unknown_ids(
    positions: DataFrame,
    trip_updates: DataFrame,
    inventory: DataFrame,
    scheduled_trips: DataFrame,
    stops: DataFrame,
) -> DataFrame:
    """Return unknown trip, route and stop ids, with row counts per feed type and first and last dates seen.

    Added trips are not expected in the schedule, but their routes and stops are.
    """
    columns = [
        "partition_date",
        "feed_base64",
        "trip_id",
        "route_id",
        "stop_id",
        "schedule_relationship",
    ]
    realtime_rows = positions.select(
        *columns, lit(True).alias("is_position")
    ).unionByName(trip_updates.select(*columns, lit(False).alias("is_position")))
    scheduled_trip_id = when(
        ~col("schedule_relationship").eqNullSafe(TRIP_ADDED), col("trip_id")
    )
    referenced_ids = (
        with_agency(realtime_rows, inventory)
        .select(
            "*",
            _explode_ids_by_kind(
                trip=scheduled_trip_id, route=col("route_id"), stop=col("stop_id")
            ),
        )
        .filter(col("unknown_id").isNotNull())
        .groupBy(*_REFERENCE_KEY)
        .agg(
            count_if("is_position").alias("position_rows"),
            count_if(~col("is_position")).alias("update_rows"),
            F.min("partition_date").alias("first_date"),
            F.max("partition_date").alias("last_date"),
        )
    )
    scheduled_ids = scheduled_trips.select(
        "agency_id", _explode_ids_by_kind(trip=col("trip_id"), route=col("route_id"))
    )
    known_ids = scheduled_ids.unionByName(
        stops.select("agency_id", _explode_ids_by_kind(stop=col("stop_id")))
    ).distinct()
    return referenced_ids.join(known_ids, _REFERENCE_KEY, "left_anti")


def _explode_ids_by_kind(**ids: Column) -> Column:
    """Unpivot the given id columns into (kind, unknown_id) rows."""
    stack_args = [arg for kind, value in ids.items() for arg in (lit(kind), value)]
    return stack(lit(len(ids)), *stack_args).alias("kind", "unknown_id")

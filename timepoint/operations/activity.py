"""Vehicle position activity, rolled up from daily counts per system to archive-wide totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, grouping, lit, when

from timepoint.catalog.feeds import with_agency
from timepoint.session import materialize

_GRAIN = ["agency_id", "system_id", "partition_date"]
_DISTINCT_COUNT_COLUMNS = {
    "unique_vehicles": ["vehicle_id"],
    "unique_routes": ["route_id"],
    "unique_runs": ["start_date", "trip_id"],
}


def build_activity_rollup(positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute record counts and exact distinct counts at each `level`: "day", "system", "agency" and "all"."""
    # Pre-aggregate by id combination, because the rollup expands its input once per level and distinct count.
    pre_aggregated = positions.groupBy(
        "feed_base64",
        "partition_date",
        "vehicle_id",
        "route_id",
        "start_date",
        "trip_id",
    ).count()
    level = (
        when(grouping("partition_date") == 0, "day")
        .when(grouping("system_id") == 0, "system")
        .otherwise("agency")
    )
    rollup = materialize(
        with_agency(pre_aggregated, inventory, ["agency_id", "system_id"])
        .groupingSets([_GRAIN, _GRAIN[:2], _GRAIN[:1]], *_GRAIN)
        .agg(
            level.alias("level"),
            F.sum("count").alias("total_records"),
            *[
                count_distinct(*id_columns).alias(name)
                for name, id_columns in _DISTINCT_COUNT_COLUMNS.items()
            ],
        )
    )
    # Ids are scoped to an agency, so distinct counts can be summed across agencies.
    count_columns = ["total_records", *_DISTINCT_COUNT_COLUMNS]
    grand_totals = rollup.filter(col("level") == "agency").agg(
        lit("all").alias("level"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns],
    )
    return rollup.unionByName(grand_totals, allowMissingColumns=True).select(
        "level", *_GRAIN, *count_columns
    )

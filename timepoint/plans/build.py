"""Build the models from an archive and register them for Spark SQL."""

import datetime as dt
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from timepoint.plans import views
from timepoint.plans.locations import service_epochs
from timepoint.plans.staging import stage_inventory
from timepoint.schemas import FEED_TYPES, VEHICLE_POSITIONS
from timepoint.session import qualify_path, run_concurrently
from timepoint.sources.inventory import INVENTORY_FILE, read_inventory
from timepoint.sources.listing import listing_locally
from timepoint.sources.tables import replace_table

DEFAULT_WAREHOUSE = "warehouse"

FEED_MODELS = {f"stg_{feed_type}": feed_type for feed_type in FEED_TYPES}

# The inventory comes from an external source that can change, so it is materialized. All other models are views.
INVENTORY_MODEL = "stg_available_feeds"

POSITION_MODELS = {
    "int_tides_vehicle_locations": views.location_pings,
    "fct_tides_vehicle_locations_quality": views.flagged_pings,
    "fct_tides_vehicle_locations": views.valid_pings,
    "feed_summary": views.feed_summary,
    "vehicle_activity": views.vehicle_activity,
}

MODELS = (*FEED_MODELS, INVENTORY_MODEL, *POSITION_MODELS)
VIEWS = (*FEED_MODELS, *POSITION_MODELS)


def build_models(
    spark: SparkSession,
    archive: str,
    inventory_path: str | None = None,
    warehouse: str = DEFAULT_WAREHOUSE,
    select: Sequence[str] = MODELS,
    service_days: tuple[dt.date, dt.date] | None = None,
) -> None:
    """Build all models or the selected ones, and register each under its name for `spark.sql`.

    `inventory_path` points to the JSON inventory if the archive does not include one, and `warehouse` is the directory
    for materialized tables. The build is idempotent and reads only the footers of the feed files. Views reflect the
    files in the archive at query time. `service_days` restricts the position models to an inclusive range of service
    dates, using Parquet predicate pushdown to skip other days.
    """
    if unknown := [name for name in select if name not in MODELS]:
        raise ValueError(
            f"Unknown model {', '.join(unknown)}. Choose from: {', '.join(MODELS)}"
        )
    archive, warehouse = qualify_path(spark, archive), qualify_path(spark, warehouse)

    @cache
    def get_staging_sql(feed_type: str) -> str:
        epochs = (
            service_epochs(*service_days)
            if service_days and feed_type == VEHICLE_POSITIONS
            else None
        )
        return views.build_staging_sql(
            spark, archive, feed_type, f"{warehouse}/schemas", epochs
        )

    def build_model(name: str) -> None:
        if name == INVENTORY_MODEL:
            inventory = read_inventory(
                spark, inventory_path or f"{archive}/{INVENTORY_FILE}"
            )
            replace_table(
                stage_inventory(inventory), f"{warehouse}/{name}"
            ).createOrReplaceTempView(name)
        else:
            views.register_view(spark, name, queries[name])

    queries = {
        name: get_staging_sql(FEED_MODELS[name])
        for name in select
        if name in FEED_MODELS
    }
    queries |= {
        name: POSITION_MODELS[name](get_staging_sql(VEHICLE_POSITIONS))
        for name in select
        if name in POSITION_MODELS
    }
    with listing_locally(spark):
        run_concurrently(spark, build_model, dict.fromkeys(select))


def describe_models(spark: SparkSession, names: Sequence[str] = MODELS) -> DataFrame:
    """Return the materialization type, row count and column count of each registered model."""

    def describe_model(name: str) -> DataFrame:
        model = spark.table(name)
        return model.agg(
            lit(name).alias("model"),
            lit("table" if name == INVENTORY_MODEL else "view").alias("materialized"),
            count("*").alias("row_count"),
            lit(len(model.columns)).cast("bigint").alias("column_count"),
        )

    with listing_locally(spark):
        return reduce(
            DataFrame.unionByName, run_concurrently(spark, describe_model, names)
        )

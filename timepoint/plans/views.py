"""Spark SQL view definitions for the models.

A view created from a DataFrame keeps its original file listing. A view defined in SQL is resolved on every query,
so it reflects the current state of the archive. Tests check each SQL definition against its DataFrame equivalent.
"""

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepoint.functions.clock import (
    SECONDS_PER_DAY,
    DEFAULT_TIMEZONE,
    MAX_EPOCH_SECONDS,
    SECONDS_PER_HOUR,
    SERVICE_DAY_SHIFT_HOURS,
)
from timepoint.operators.copies import BLOCK_DIGITS
from timepoint.operators.skew import HOT_KEY_MIN_ROWS, MAX_TRACKED_KEYS, sample_fraction
from timepoint.plans.descriptions import column_descriptions
from timepoint.plans.locations import (
    DATED_PING_KEY,
    LOCATION_COLUMNS,
    PING_ID,
    STAGED_AS,
)
from timepoint.schemas import EPOCH_COLUMNS, FEED_COLUMNS, PATH_COLUMNS, to_ddl
from timepoint.sources import files
from timepoint.sources.archive import DATA_FILES, ROW_ID
from timepoint.sources.listing import (
    resolve_common_types,
    group_files_by_schema,
    list_partitions,
)

# Parquet's conventional name for a dataset's schema-only metadata file.
_SCHEMA_FILE = "_common_metadata"

_PING_KEY_SQL = ", ".join(DATED_PING_KEY)
_LOCATION_COLUMNS_SQL = ", ".join(LOCATION_COLUMNS)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register a query as a temporary view with a comment on every column."""
    descriptions = column_descriptions(spark.sql(query).columns)
    columns = ", ".join(
        f"`{column}` COMMENT {_quote_sql_string(text)}"
        for column, text in descriptions.items()
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({columns}) AS {query}")


def build_staging_sql(
    spark: SparkSession,
    archive: str,
    feed_type: str,
    schema_root: str,
    epochs: range | None = None,
) -> str:
    """Build the staging SQL for a feed type. For positions, `epochs` optionally filters on the vehicle timestamp.

    SQL can't specify a schema when querying files directly, so a schema file is written under `schema_root` for
    Spark to read. It is compatible with all current archive files, and with later ones whose numeric types are no wider.
    """
    data_dir = f"{archive}/{feed_type}"
    schema_dir = f"{schema_root}/{feed_type}"
    files_by_schema = group_files_by_schema(spark, list_partitions(data_dir))
    schema = StructType.fromDDL(
        to_ddl(
            resolve_common_types(
                feed_type, files_by_schema, expect_unsigned_epochs=not files_by_schema
            )
            | PATH_COLUMNS
        )
    )
    for folder in (data_dir, schema_dir):
        files.make_folder(folder)
    filesystem, path = files.resolve_filesystem(f"{schema_dir}/{_SCHEMA_FILE}")
    pq.write_metadata(to_arrow_schema(schema), path, filesystem=filesystem)

    def build_cast_sql(name: str, dtype: str) -> str:
        expr = f"CAST(`{name}` AS {dtype})"
        if name in EPOCH_COLUMNS[feed_type]:
            expr = f"CASE WHEN `{name}` BETWEEN {-MAX_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN timestamp_seconds({expr}) END"
        return f"{expr} AS `{'vehicle_timestamp' if name == 'timestamp' else name}`"

    # If every feed key is all digits, Spark infers a numeric partition column and drops leading zeros.
    return f"""
        SELECT CAST(date AS date) AS partition_date,
            CASE typeof(base64url) WHEN 'string' THEN coalesce(CAST(base64url AS string), '') WHEN 'void' THEN ''
                ELSE regexp_extract(_metadata.file_path, '/base64url=([^/]*)/[^/]*$') END AS feed_base64,
            {", ".join(build_cast_sql(*column) for column in FEED_COLUMNS[feed_type].items())}, {ROW_ID}
        FROM parquet.`{files.glob_escaped(data_dir).replace("`", "``")}`
            WITH (path = {_quote_sql_string(files.glob_escaped(schema_dir))}, pathGlobFilter = '{{{DATA_FILES},{_SCHEMA_FILE}}}')
        {"" if epochs is None else f"WHERE timestamp >= {epochs.start} AND timestamp < {epochs.stop}"}
    """


def location_pings(staging_sql: str) -> str:
    shifted_timestamp = f"timestamp_seconds(unix_seconds(vehicle_timestamp) + {SERVICE_DAY_SHIFT_HOURS * SECONDS_PER_HOUR})"
    exprs = STAGED_AS | {
        "service_date": _utc_date(
            f"from_utc_timestamp({shifted_timestamp}, '{DEFAULT_TIMEZONE}')"
        )
    }
    columns = (
        f"{exprs.get(name, f'CAST(NULL AS {dtype})')} AS {name}"
        for name, dtype in LOCATION_COLUMNS.items()
    )
    return f"SELECT {', '.join(columns)} FROM ({staging_sql})"


def flagged_pings(staging_sql: str, hot_rows: int = HOT_KEY_MIN_ROWS) -> str:
    """Build SQL that flags duplicate pings. Hot keys are sampled at query time and numbered in id-prefix blocks."""
    fraction = sample_fraction(hot_rows)
    join_condition = " AND ".join(
        f"own.{name} <=> hot_blocks.{name}" for name in (*DATED_PING_KEY, "block")
    )
    return f"""
        WITH pings AS ({location_pings(staging_sql)}),
        hot_keys AS (
            SELECT xxhash64({_PING_KEY_SQL}) AS digest, count(*) AS sampled
            FROM pings TABLESAMPLE ({100 * fraction:f} PERCENT) REPEATABLE (0)
            GROUP BY digest HAVING sampled > {hot_rows * fraction} ORDER BY sampled DESC, digest LIMIT {MAX_TRACKED_KEYS}
        ),
        blocks AS (
            SELECT *, CASE WHEN array_contains((SELECT collect_list(digest) FROM hot_keys), xxhash64({_PING_KEY_SQL}))
                THEN left({PING_ID}, {BLOCK_DIGITS}) END AS block
            FROM pings
        ),
        hot_blocks AS (
            SELECT {_PING_KEY_SQL}, block, sum(count(*)) OVER (PARTITION BY {_PING_KEY_SQL} ORDER BY block) - count(*) AS earlier,
                sum(count(*)) OVER (PARTITION BY {_PING_KEY_SQL}) AS copies
            FROM blocks WHERE block IS NOT NULL GROUP BY {_PING_KEY_SQL}, block
        ),
        own AS (
            SELECT *, row_number() OVER (PARTITION BY {_PING_KEY_SQL}, block ORDER BY {PING_ID}) AS place,
                count(*) OVER (PARTITION BY {_PING_KEY_SQL}, block) AS copies
            FROM blocks
        )
        SELECT own.* EXCEPT (block, place, copies), coalesce(earlier, 0) + place AS _row_num, _row_num = 1 AS is_valid,
            _row_num = 1 AS first_instance, coalesce(hot_blocks.copies, own.copies) > 1 AS has_dups
        FROM own LEFT JOIN hot_blocks ON {join_condition}
    """


def valid_pings(staging_sql: str) -> str:
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {_PING_KEY_SQL} ORDER BY {PING_ID}) AS place"
    )
    return f"SELECT {_LOCATION_COLUMNS_SQL} FROM (SELECT *, {row_number_sql} FROM ({location_pings(staging_sql)})) WHERE place = 1"


def feed_summary(staging_sql: str) -> str:
    return f"""
        SELECT feed_url, {_utc_date("feed_timestamp")} AS date, count(*) AS total_records,
            count(DISTINCT vehicle_id) AS unique_vehicles, count(DISTINCT route_id) AS unique_routes,
            count(DISTINCT trip_id) AS unique_trips,
            min(feed_timestamp) AS first_update, max(feed_timestamp) AS last_update,
            avg(speed) FILTER (WHERE speed > 0) AS avg_speed_mps, count_if(speed > 0) AS records_with_speed
        FROM ({staging_sql})
        GROUP BY ALL
        ORDER BY date DESC NULLS LAST, feed_url NULLS LAST
    """


def vehicle_activity(staging_sql: str) -> str:
    return f"""
        SELECT vehicle_id, vehicle_label, route_id,
            timestamp_seconds(floor(unix_seconds(feed_timestamp) / {SECONDS_PER_HOUR}) * {SECONDS_PER_HOUR}) AS hour,
            count(*) AS updates_per_hour, count(DISTINCT trip_id) AS trips_served,
            avg(speed) FILTER (WHERE speed > 0) AS avg_speed_mps, max(speed) AS max_speed_mps,
            min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon,
            min(feed_timestamp) AS first_update, max(feed_timestamp) AS last_update
        FROM ({staging_sql})
        WHERE vehicle_id IS NOT NULL
        GROUP BY ALL
        ORDER BY hour DESC NULLS LAST, vehicle_id
    """


def _utc_date(timestamp_sql: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_sql}) / {SECONDS_PER_DAY}) AS int))"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

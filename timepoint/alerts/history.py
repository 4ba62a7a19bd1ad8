"""Reconstruct alert version history from feed snapshots, each of which repeats every currently posted alert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from timepoint.functions.clock import epoch_to_timestamp, epochs_to_timestamps
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.operators.scan import row_number, scan
from timepoint.operators.spells import collapse_state_intervals
from timepoint.session import materialize

ALERT_KEY = ("feed_base64", "entity_id")

_CONTENT_COLUMNS = (
    "header_text",
    "description_text",
    "cause",
    "effect",
    "severity_level",
)
_PERIOD_COLUMNS = ("active_period_start", "active_period_end")


def filter_valid_alerts(alerts_df: DataFrame) -> DataFrame:
    """Keep alert rows with a non-null `entity_id` and a positive `feed_timestamp`."""
    return alerts_df.filter(all_not_null("entity_id") & all_positive("feed_timestamp"))


def alert_versions(alerts_df: DataFrame) -> DataFrame:
    """Return one row per alert version (SCD Type 2). Reverting to earlier content creates a new version."""
    tracked_columns = [*_CONTENT_COLUMNS, *_PERIOD_COLUMNS]
    snapshots_df = (
        filter_valid_alerts(alerts_df)
        .groupBy("feed_timestamp", *ALERT_KEY)
        .agg(F.min(struct(*tracked_columns)).alias("content"))
        .select("feed_timestamp", *ALERT_KEY, "content.*")
    )
    versions_df = materialize(
        collapse_state_intervals(
            snapshots_df, ALERT_KEY, "feed_timestamp", tracked_columns
        )
    )
    return scan(
        versions_df, ALERT_KEY, ["first_at"], {"version_no": row_number()}
    ).select(
        *ALERT_KEY,
        "version_no",
        epoch_to_timestamp("first_at").alias("valid_from"),
        epoch_to_timestamp("next_at").alias("valid_to"),
        epoch_to_timestamp("last_at").alias("last_seen"),
        col("length").alias("snapshot_count"),
        *_CONTENT_COLUMNS,
        *epochs_to_timestamps(*_PERIOD_COLUMNS),
    )

"""Read an extract: a directory with one flat Parquet table per input, each named TABLE.parquet.

An archive can also be read as an extract. When the flat tables are missing, its partitioned FEED_TYPE
directories and inventory.json are used instead, so every query runs directly on a synced archive.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from timepoint.schemas import (
    FEED_TYPES,
    SERVICE_ALERTS,
    TABLE_COLUMNS,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
    to_ddl,
)
from timepoint.session import (
    configured,
    path_exists,
    resolve_input_path,
    scratch_folder,
)
from timepoint.sources.archive import feed_rows, read_feed, write_feed
from timepoint.sources.inventory import INVENTORY_FILE, read_inventory, write_inventory
from timepoint.sources.listing import read_table_types


@dataclass(frozen=True)
class Extract:
    """Reader for the input tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        object.__setattr__(self, "folder", resolve_input_path(self.spark, self.folder))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def feed(self, feed_type: str, row_ids: bool = False) -> DataFrame:
        if self.is_archived(feed_type):
            return read_feed(self.spark, self.folder, feed_type, row_ids=row_ids)
        path = f"{self.folder}/{feed_type}.parquet"
        source_df = self.spark.read.schema(
            to_ddl(TABLE_COLUMNS[feed_type] | read_table_types(self.spark, path))
        ).parquet(path)
        return feed_rows(source_df, feed_type, row_ids)

    @property
    def feeds(self) -> dict[str, DataFrame]:
        return {feed_type: self.feed(feed_type) for feed_type in FEED_TYPES}

    @property
    def positions(self) -> DataFrame:
        return self.feed(VEHICLE_POSITIONS)

    @property
    def positions_with_ids(self) -> DataFrame:
        return self.feed(VEHICLE_POSITIONS, row_ids=True)

    @property
    def trip_updates(self) -> DataFrame:
        return self.feed(TRIP_UPDATES)

    @property
    def alerts(self) -> DataFrame:
        return self.feed(SERVICE_ALERTS)

    @property
    def inventory(self) -> DataFrame:
        if self.is_archived("feed_inventory"):
            return read_inventory(self.spark, f"{self.folder}/{INVENTORY_FILE}")
        return self.table("feed_inventory")

    @property
    def requests(self) -> DataFrame:
        return self.table("feed_requests")

    @property
    def local_files(self) -> DataFrame:
        return self.table("local_files")

    @property
    def zones(self) -> DataFrame:
        return self.table("agency_zones")

    @property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @property
    def scheduled_trips(self) -> DataFrame:
        return self.table("scheduled_trips")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times")

    def archive(self, feed_types: Sequence[str] = FEED_TYPES) -> str:
        """Return this directory's path if it is a partitioned archive; otherwise create one with `as_archive`."""
        return (
            self.folder
            if all(map(self.is_archived, feed_types))
            else self.as_archive(feed_types)
        )

    def as_archive(self, feed_types: Sequence[str] = FEED_TYPES) -> str:
        """Write the feed tables to a new partitioned archive in the shared directory and return its path."""
        archive_path = scratch_folder(self.spark, "archive")
        # A feed's shuffle files are several times its size, so clean them up before writing the next feed.
        with configured(
            self.spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            for feed_type in feed_types:
                write_feed(self.feed(feed_type), archive_path, feed_type)
        return archive_path

    def as_inventory_json(self) -> str:
        """Return the path to the inventory as a JSON array, exporting it to the shared directory if needed."""
        if self.is_archived("feed_inventory"):
            return f"{self.folder}/{INVENTORY_FILE}"
        output_dir = scratch_folder(self.spark, "inventory")
        write_inventory(self.inventory, output_dir)
        return output_dir

    def is_archived(self, table: str) -> bool:
        """Check whether a feed or the inventory is stored in the archive layout instead of as a flat table."""
        return not self._holds(f"{table}.parquet") and any(
            map(self._holds, [*FEED_TYPES, INVENTORY_FILE])
        )

    def _holds(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}")

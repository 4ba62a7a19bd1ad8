"""Output tables: plain Parquet directories that are fully overwritten or updated partition by partition."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from timepoint.operators.copies import deduplicate_by_key
from timepoint.session import qualify_path
from timepoint.sources import files
from timepoint.sources.listing import NULL_PARTITION, listing_locally
from timepoint.sources.two_step import TwoPhaseWrite

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a DataFrame that reads the written table.

    Raises FileExistsError if the directory contains unrelated files, so a mistyped path cannot cause data loss.
    """
    path = qualify_path(df.sparkSession, path)
    allowed_prefixes = (
        "part-",
        ".part-",
        "_",
        "._",
        *[f"{name}=" for name in partition_by],
    )
    if unexpected_names := [
        name for name in files.names_in(path) if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not a table that can be replaced: it holds {unexpected_names[0]}"
        )
    writer = _cluster_by_partition(df, partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that inserts new rows and replaces existing rows with the same key."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_age", lit(1)).unionByName(
            updates_df.withColumn("_age", lit(0))
        )
        return deduplicate_by_key(combined_df, keys, ["_age"]).drop("_age")

    return merge


def add_distinct(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge existing and new rows, dropping exact duplicates."""
    return existing_df.unionByName(updates_df).distinct()


class PartitionedTable:
    """A single-writer table that is updated by rewriting only the partitions affected by each batch.

    Partitions are identified by their relative path, such as bucket=3/day=2026-03-10. Partition values must be
    valid in a directory name without escaping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        subfolders: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.partition_by = list(partition_by)
        self._folders = [*partition_by, *subfolders]

    def declare(self, schema: StructType) -> None:
        """Save the schema if the table is new, so that it can be read while still empty."""
        if not files.exists(self._schema_file):
            files.write_text(self._schema_file, schema.json())

    def partitions(self, parent_dir: str = "") -> list[str]:
        """List all partitions, or only those under the top-level directory `parent_dir`."""
        paths = [parent_dir]
        for column in self.partition_by[bool(parent_dir) :]:
            entries = (
                (parent, name)
                for parent in paths
                for name in files.names_in(f"{self.path}/{parent}")
            )
            paths = [
                f"{parent}/{name}".lstrip("/")
                for parent, name in entries
                if name.startswith(f"{column}=")
            ]
        return paths

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths for the rows in `df`."""
        path_segments = [
            concat(
                lit(f"{column}="),
                coalesce(col(column).cast("string"), lit(NULL_PARTITION)),
            )
            for column in self.partition_by
        ]
        partition_values_df = df.select(*self.partition_by).distinct()
        return [
            name
            for (name,) in partition_values_df.select(
                concat_ws("/", *path_segments)
            ).collect()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        schema = self._schema()
        selected_partitions = (
            self.partitions() if partitions is None else sorted(set(partitions))
        )
        if not (
            partition_dirs := list(
                filter(
                    files.exists,
                    (f"{self.path}/{name}" for name in selected_partitions),
                )
            )
        ):
            return self.spark.createDataFrame([], schema).limit(0)
        with listing_locally(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*partition_dirs)
                .select(*schema.names)
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. This operation is idempotent."""
        self.declare(df.schema)
        self._overwrite(_cluster_by_partition(df, self._folders))

    def applied_batches(self) -> list[int]:
        """Return the IDs of the batches committed by `upsert`."""
        return [
            batch_id
            for first_id, last_id in self._progress()["applied"]
            for batch_id in range(first_id, last_id + 1)
        ]

    def upsert(
        self,
        batch_id: int,
        updates_df: DataFrame,
        merge: Merge,
        affected_partitions: Sequence[str] | None = None,
    ) -> list[str]:
        """Overwrite `affected_partitions` with `merge(existing_df, updates_df)`, exactly once per batch ID.

        The affected partitions default to those in `updates_df`. They are returned, even when the last batch is
        replayed. Batch IDs must increase. Merged rows are staged before any partition is overwritten. If the
        application crashes after staging, the next call republishes them instead of merging into a partially
        updated table.
        """
        self.recover()
        progress = self._progress()
        if progress["applied"] and batch_id <= progress["applied"][-1][1]:
            return progress["touched"]
        self.declare(updates_df.schema)
        affected_partitions = list(
            self.partitions_of(updates_df)
            if affected_partitions is None
            else affected_partitions
        )

        def stage_batch(staging_dir: str) -> None:
            merged_df = merge(self.read(affected_partitions), updates_df)
            _cluster_by_partition(merged_df, self._folders).write.partitionBy(
                *self._folders
            ).parquet(staging_dir)
            files.write_text(
                f"{staging_dir}/_progress.json",
                json.dumps(_advance_progress(progress, batch_id, affected_partitions)),
            )

        self._writes.run(stage_batch)
        return affected_partitions

    def recover(self) -> None:
        """Publish any batch that is fully staged but not yet committed."""
        self._writes.recover()

    @property
    def _writes(self) -> TwoPhaseWrite[None]:
        return TwoPhaseWrite(f"{self.path}/_merged", self._publish)

    def _publish(self, staging_dir: str) -> None:
        progress_json = files.read_text(f"{staging_dir}/_progress.json")
        staged_table = PartitionedTable(self.spark, staging_dir, self.partition_by)
        staged_table.declare(self._schema())
        self._overwrite(staged_df := staged_table.read())
        for empty_partition in set(json.loads(progress_json)["touched"]).difference(
            staged_table.partitions()
        ):
            if files.exists(f"{self.path}/{empty_partition}"):
                replace_table(
                    staged_df.drop(*self.partition_by).limit(0),
                    f"{self.path}/{empty_partition}",
                )
        files.write_text(f"{self.path}/_progress.json", progress_json)

    def _progress(self) -> dict:
        """Return the ranges of committed batch IDs and the partitions affected by the latest batch."""
        if progress_json := files.read_text_if_present(f"{self.path}/_progress.json"):
            return json.loads(progress_json)
        # Fall back to the per-batch marker files written by version 0.1.
        legacy_batch_ids = sorted(
            int(name)
            for name in files.names_in(f"{self.path}/_applied")
            if name.isdigit()
        )
        return {
            "applied": [(batch_id, batch_id) for batch_id in legacy_batch_ids],
            "touched": [],
        }

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._folders).parquet(self.path)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(files.read_text(self._schema_file)))


class BatchLog(PartitionedTable):
    """An append-only table of partial results, with one directory per partition and batch."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str):
        super().__init__(spark, path, [partition_by], subfolders=["batch"])

    def add(self, batch_id: int, df: DataFrame) -> list[str]:
        """Write a batch, overwriting any earlier attempt, and return the partitions that contain it."""
        self.replace_partitions(df.withColumn("batch", lit(batch_id)))
        return [
            name
            for name in self.partitions()
            if files.exists(f"{self.path}/{name}/batch={batch_id}")
        ]


def _advance_progress(
    progress: dict, batch_id: int, affected_partitions: list[str]
) -> dict:
    *earlier_ranges, (first_id, last_id) = progress["applied"] or [
        (batch_id, batch_id - 1)
    ]
    latest_ranges = (
        [(first_id, batch_id)]
        if batch_id == last_id + 1
        else [(first_id, last_id), (batch_id, batch_id)]
    )
    return {
        "applied": [*earlier_ranges, *latest_ranges],
        "touched": affected_partitions,
    }


def _cluster_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns before writing. Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df

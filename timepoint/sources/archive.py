"""The feed archive: Parquet files partitioned as FEED_TYPE/date=YYYY-MM-DD/base64url=KEY/.

Readers return *feed rows*, the input to every job: `partition_date` and `feed_base64` from the path, plus the
file's columns unchanged. Setting `row_ids` appends a unique `_uuid` column, which is not stored in the archive.
"""

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from timepoint.operators.joins import join_lookup
from timepoint.schemas import (
    FEED_COLUMNS,
    PARTITION_KEY,
    PATH_COLUMNS,
    TABLE_COLUMNS,
    to_ddl,
)
from timepoint.session import configured, qualify_path
from timepoint.sources import files
from timepoint.sources.listing import (
    SchemaGroup,
    resolve_common_types,
    list_day_folders,
    group_files_by_schema,
    list_partitions,
    listing_locally,
)

DATA_FILES = "*.parquet"
FILE_NAME = "_file_name"

ROW_ID = "md5(concat_ws('#', substring_index(_metadata.file_path, '/', -4), _metadata.row_index)) AS _uuid"


def feed_rows(source_df: DataFrame, feed_type: str, row_ids: bool = False) -> DataFrame:
    """Convert a batch or streaming file scan of one feed type to feed rows.

    The row ID hashes the row index and the file's path relative to the archive, so it distinguishes
    duplicate rows and is stable when a task is retried or the archive is moved.
    """
    # Partition paths can't distinguish an empty key from null, and keys are never null.
    select_exprs = ["date AS partition_date", "coalesce(base64url, '') AS feed_base64"]
    # Even a no-op cast prevents Spark from reusing a shuffle across two branches of a plan.
    source_types = dict(source_df.dtypes)
    for name, data_type in FEED_COLUMNS[feed_type].items():
        expr = f"`{name}`" if name in source_types else "NULL"
        select_exprs.append(
            expr
            if source_types.get(name) == data_type
            else f"CAST({expr} AS {data_type}) AS `{name}`"
        )
    return (
        source_df.selectExpr(*select_exprs, ROW_ID)
        if row_ids
        else source_df.selectExpr(*select_exprs)
    )


def create_empty_feed(
    spark: SparkSession, feed_type: str, row_ids: bool = False
) -> DataFrame:
    df = feed_rows(
        spark.createDataFrame([], to_ddl(TABLE_COLUMNS[feed_type])).limit(0), feed_type
    )
    return df.withColumn("_uuid", lit("")) if row_ids else df


def select_stored_columns(rows: DataFrame) -> DataFrame:
    """Convert feed rows to the storage schema by dropping `_uuid` and renaming the partition columns."""
    return rows.drop("_uuid").withColumnsRenamed(dict(zip(PARTITION_KEY, PATH_COLUMNS)))


def read_feed(
    spark: SparkSession,
    archive_path: str,
    feed_type: str,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
    row_ids: bool = False,
) -> DataFrame:
    """Read the feed rows of one feed type for an inclusive date range.

    Other dates are pruned before listing. Empty directories, partially published partitions and files not
    matching *.parquet are ignored. Each file is read with the types in its footer, such as unsigned epochs,
    and then cast.
    """
    to_feed_rows = partial(feed_rows, feed_type=feed_type, row_ids=row_ids)
    df = _read_layouts(
        spark, archive_path, feed_type, start_date, end_date, to_feed_rows
    )
    return create_empty_feed(spark, feed_type, row_ids) if df is None else df


def read_raw_feed(spark: SparkSession, archive_path: str, feed_type: str) -> DataFrame:
    """Like `read_feed`, but keep the files' original columns and add `FILE_NAME` so the files can be rewritten."""

    def to_raw_rows(scan: DataFrame) -> DataFrame:
        casts = {
            name: col(name).cast(data_type)
            for name, data_type in FEED_COLUMNS[feed_type].items()
            if name in scan.columns
        }
        df = scan.withColumns({**casts, FILE_NAME: col("_metadata.file_name")}).fillna(
            {"base64url": ""}
        )
        return df.withColumnsRenamed(dict(zip(PATH_COLUMNS, PARTITION_KEY)))

    df = _read_layouts(
        spark, archive_path, feed_type, dt.date.min, dt.date.max, to_raw_rows
    )
    return (
        create_empty_feed(spark, feed_type).withColumn(FILE_NAME, lit(""))
        if df is None
        else df
    )


def stream_feed(
    spark: SparkSession,
    archive_path: str,
    feed_type: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the feed rows of one feed type, with row IDs, as files arrive in the archive.

    Epoch columns may be signed or unsigned. Other numeric types must match, or be narrower than, those in
    the latest date's files.
    """
    root = f"{qualify_path(spark, archive_path)}/{feed_type}"
    files.make_folder(root)
    latest_partitions = list_partitions(
        root, max(list_day_folders(root).values(), default=dt.date.max)
    )
    types = resolve_common_types(
        feed_type,
        group_files_by_schema(spark, latest_partitions),
        expect_unsigned_epochs=True,
    )
    # Spark puts partition columns last. Declaring them there lets the stream start before any partition exists.
    reader = spark.readStream.schema(to_ddl(types | PATH_COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Moved files keep their original modification time, so the default maxFileAge would skip them.
    stream_df = reader.options(pathGlobFilter=DATA_FILES, maxFileAge="36500d").parquet(
        root
    )
    return feed_rows(stream_df, feed_type, row_ids=True)


def write_feed(rows: DataFrame, archive_path: str, feed_type: str) -> None:
    """Write feed rows with dynamic partition overwrite, leaving all other partitions unchanged.

    A small partition is written as one file; a large one is split across tasks. Spark generates the file
    names, so copy jobs use this to write to a staging directory and then publish the files.
    """
    writer = (
        select_stored_columns(rows)
        .hint("rebalance", *PATH_COLUMNS)
        .write.partitionBy(*PATH_COLUMNS)
    )
    # Per-file overhead dominates for small feeds, so prevent Spark from coalescing them all into one task.
    with configured(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "4KB",
    ):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{archive_path}/{feed_type}"
        )


def only_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Filter feed rows to the given (partition_date, feed_base64) pairs.

    The dates and the feed key range are applied as literal predicates to enable partition pruning.
    """
    date_col, feed_col = map(col, PARTITION_KEY)
    dates, min_feed, max_feed = partitions.agg(
        collect_set(date_col), F.min(feed_col), F.max(feed_col)
    ).first()
    if not dates:
        return rows.limit(0)
    pruned_df = rows.filter(date_col.isin(dates) & feed_col.between(min_feed, max_feed))
    return join_lookup(
        pruned_df, partitions.select(date_col, feed_col), PARTITION_KEY, "left_semi"
    )


def _read_layouts(
    spark: SparkSession,
    archive_path: str,
    feed_type: str,
    start_date: dt.date,
    end_date: dt.date,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Read and transform each schema group, then union the results. Return None if the date range has no files."""
    root = f"{qualify_path(spark, archive_path)}/{feed_type}"

    def read_group(schema_group: SchemaGroup) -> DataFrame:
        reader = spark.read.schema(to_ddl(PATH_COLUMNS | schema_group.types)).option(
            "basePath", root
        )
        return transform(reader.parquet(*map(files.glob_escaped, schema_group.files)))

    with listing_locally(spark):
        scans = list(
            map(
                read_group,
                group_files_by_schema(
                    spark, list_partitions(root, start_date, end_date)
                ),
            )
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)
        if scans
        else None
    )

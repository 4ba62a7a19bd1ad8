"""In-place removal of exact duplicate rows from an archive."""

from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, xxhash64

from timepoint.schemas import PARTITION_KEY, PATH_COLUMNS
from timepoint.session import materialize, qualify_path
from timepoint.sources import files
from timepoint.sources.archive import (
    FILE_NAME,
    only_partitions,
    read_feed,
    read_raw_feed,
    select_stored_columns,
)
from timepoint.sources.partitions import (
    list_data_files,
    read_footer,
    move_into_partition,
)
from timepoint.sources.two_step import TwoPhaseWrite


def deduplicate_partitions(
    spark: SparkSession, archive: str, feed_type: str
) -> DataFrame:
    """Deduplicate partitions in place and return every partition's row count before and after.

    Affected partitions are found by shuffling row hashes. Only their rows are then compared in full and
    rewritten; other partitions are untouched. File names are preserved, and each row stays in the first file
    that contained it, so partitions remain complete during the rewrite and streams do not reprocess the files.
    """
    archive = qualify_path(spark, archive)
    rewrite = TwoPhaseWrite(
        f"{archive}/_distinct/{feed_type}",
        partial(_replace_files, spark, f"{archive}/{feed_type}"),
    )
    rewrite.recover()
    raw = read_raw_feed(spark, archive, feed_type)
    data_cols = raw.drop(*PARTITION_KEY, FILE_NAME).columns
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*data_cols, *map(isnull, data_cols))
    old_counts = materialize(
        raw.groupBy(*PARTITION_KEY).agg(
            count("*").alias("rows_before"), count_distinct(row_hash).alias("hashes")
        )
    )
    affected = old_counts.filter(col("hashes") < col("rows_before"))
    if not affected.isEmpty():
        deduped = (
            only_partitions(raw, affected)
            .groupBy(*PARTITION_KEY, *data_cols)
            .agg(F.min(FILE_NAME).alias(FILE_NAME))
        )
        by_file = select_stored_columns(deduped).repartition(*PATH_COLUMNS, FILE_NAME)
        rewrite.run(
            by_file.write.partitionBy(*PATH_COLUMNS, FILE_NAME)
            .option("maxRecordsPerFile", 0)
            .parquet
        )

    new_counts = (
        read_feed(spark, archive, feed_type)
        .groupBy(*PARTITION_KEY)
        .agg(count("*").alias("rows_after"))
    )
    rewritten = (col("rows_before") != col("rows_after")).alias("rewritten")
    return old_counts.join(new_counts, list(PARTITION_KEY)).select(
        *PARTITION_KEY, "rows_before", "rows_after", rewritten
    )


def _replace_files(spark: SparkSession, root: str, staging_dir: str) -> None:
    def replace_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["folder"].to_pylist():
                _replace_partition(f"{staging_dir}/{path}", f"{root}/{path}")
            yield batch

    date_dirs = [
        name for name in files.names_in(staging_dir) if name.startswith("date=")
    ]
    paths = [
        f"{day}/{feed}"
        for day in date_dirs
        for feed in files.names_in(f"{staging_dir}/{day}")
    ]
    paths_df = spark.createDataFrame(pa.table({"folder": paths})).repartition(
        spark.sparkContext.defaultParallelism
    )
    paths_df.mapInArrow(replace_partitions, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _replace_partition(staging_dir: str, target_dir: str) -> None:
    """Replace each file with its deduplicated version, which may be empty. A retry completes any remaining work."""
    # Spark URL-encodes the file name, then escapes it again in the partition directory name, so decode twice.
    staged_dirs = {
        unquote(unquote(name.partition("=")[2])): name
        for name in files.names_in(staging_dir)
    }
    for name in sorted({*staged_dirs, *list_data_files(target_dir)}):
        if name in staged_dirs:
            for staged_file in list_data_files(f"{staging_dir}/{staged_dirs[name]}"):
                move_into_partition(
                    f"{staging_dir}/{staged_dirs[name]}/{staged_file}", target_dir, name
                )
        else:
            fs, path = files.resolve_filesystem(f"{staging_dir}/{name}")
            pq.write_table(
                read_footer(f"{target_dir}/{name}")
                .schema.to_arrow_schema()
                .empty_table(),
                path,
                filesystem=fs,
            )
            move_into_partition(f"{staging_dir}/{name}", target_dir, name)

"""Partition discovery and file schema inspection for one feed type's directory."""

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from timepoint.functions.naming import DATA_FILE
from timepoint.schemas import EPOCH_COLUMNS, FEED_COLUMNS, PATH_COLUMNS
from timepoint.session import configured
from timepoint.sources import files
from timepoint.sources.partitions import MANIFEST_FILE, read_footer, is_data_file

# Above this many files or directories, listing and footer reads run on executors instead of the driver.
MAX_DRIVER_FILES = 2000

UNSIGNED_64 = "decimal(20,0)"

# The Spark type used to read each unsigned Parquet integer type.
_UNSIGNED_TO_SPARK_TYPE = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": UNSIGNED_64,
}

# Spark's directory name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partition(NamedTuple):
    day: dt.date
    feed_base64: str
    files: list[str]


class SchemaGroup(NamedTuple):
    """Files that share a schema. `stored_types` maps each column to its Spark type or unsigned Arrow type name."""

    stored_types: dict[str, str]
    files: list[str]

    @property
    def types(self) -> dict[str, str]:
        return {
            name: _UNSIGNED_TO_SPARK_TYPE.get(dtype, dtype)
            for name, dtype in self.stored_types.items()
        }


@contextmanager
def listing_locally(spark: SparkSession) -> Iterator[None]:
    """Prefer listing on the driver. By default Spark runs one task per path above a few dozen, which is slower."""
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with (
        configured(spark, f"{conf_prefix}.threshold", MAX_DRIVER_FILES),
        configured(
            spark,
            f"{conf_prefix}.parallelism",
            2 * spark.sparkContext.defaultParallelism,
        ),
    ):
        yield


def list_day_folders(
    root: str, start_date: dt.date = dt.date.min, end_date: dt.date = dt.date.max
) -> dict[str, dt.date]:
    """Map each date= directory name in the inclusive range to its date."""
    dates_by_dir = {}
    for name in files.names_in(root):
        try:
            dates_by_dir[name] = dt.datetime.strptime(name, "date=%Y-%m-%d").date()
        except ValueError:
            continue
    return {
        name: day for name, day in dates_by_dir.items() if start_date <= day <= end_date
    }


def list_partitions(
    root: str, start_date: dt.date = dt.date.min, end_date: dt.date = dt.date.max
) -> list[Partition]:
    """List partitions with data files, skipping partially published ones. Makes one listing call per day."""

    def list_day_partitions(date_dir: str, day: dt.date) -> list[Partition]:
        filesystem, path = files.resolve_filesystem(f"{root}/{date_dir}")
        filenames_by_feed = defaultdict(list)
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True)):
            feed_dir, _, name = entry.path.removeprefix(f"{path}/").partition("/")
            if (
                entry.is_file
                and entry.size
                and feed_dir.startswith("base64url=")
                and "/" not in name
            ):
                filenames_by_feed[feed_dir].append(name)
        return [
            Partition(
                day,
                _parse_feed_key(feed_dir),
                [
                    f"{root}/{date_dir}/{feed_dir}/{name}"
                    for name in filenames
                    if is_data_file(name)
                ],
            )
            for feed_dir, filenames in filenames_by_feed.items()
            if any(map(is_data_file, filenames))
            and (DATA_FILE in filenames or MANIFEST_FILE not in filenames)
        ]

    dates_by_dir = list_day_folders(root, start_date, end_date)
    with ThreadPoolExecutor() as pool:
        return [
            partition
            for day_partitions in pool.map(
                list_day_partitions, dates_by_dir, dates_by_dir.values()
            )
            for partition in day_partitions
        ]


def group_files_by_schema(
    spark: SparkSession,
    partitions: Sequence[Partition],
    local_files: int = MAX_DRIVER_FILES,
) -> list[SchemaGroup]:
    """Group the partitions' files by the schema in their Parquet footers."""

    def add_file_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "types", pa.array(_read_file_types(batch["file"].to_pylist()))
            )

    paths = [path for partition in partitions for path in partition.files]
    if len(paths) > local_files and files.is_arrow_accessible(paths[0]):
        paths_df = spark.createDataFrame(pa.table({"file": paths})).repartition(
            spark.sparkContext.defaultParallelism
        )
        file_types_df = paths_df.mapInArrow(add_file_types, "file string, types string")
        paths_by_schema = dict(
            file_types_df.groupBy("types").agg({"file": "collect_list"}).collect()
        )
    else:
        paths_by_schema = defaultdict(list)
        for path, types_json in zip(paths, _read_file_types(paths)):
            paths_by_schema[types_json].append(path)
    return [
        SchemaGroup(json.loads(types_json), sorted(group_paths))
        for types_json, group_paths in sorted(paths_by_schema.items())
    ]


def read_table_types(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Return the Spark column types of an unpartitioned table: one file or a directory of files sharing a schema.

    Spark reads the footer, so any filesystem it can access works. The result is empty if the table has no files
    or has a column type that Spark does not support.
    """
    try:
        dtypes = spark.read.parquet(table_path).dtypes
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PARQUET_TYPE_ILLEGAL"):
            return {}
        raise
    return {
        name: dtype
        for name, dtype in dtypes
        if name not in PATH_COLUMNS and dtype != "void"
    }


def resolve_common_types(
    feed_type: str, schema_groups: Sequence[SchemaGroup], expect_unsigned_epochs: bool
) -> dict[str, str]:
    """Return one type per column that Spark can widen all files to, for readers that need a schema up front.

    The decimal that holds both signed and unsigned 64-bit integers is slower to read, so it is used only when needed.
    """

    def resolve_type(name: str, declared_type: str) -> str:
        stored_types = {group.stored_types.get(name) for group in schema_groups}
        assume_uint64 = (
            expect_unsigned_epochs
            and name in EPOCH_COLUMNS[feed_type]
            and stored_types.isdisjoint(_UNSIGNED_TO_SPARK_TYPE)
        )
        return (
            UNSIGNED_64
            if assume_uint64 or "uint64" in stored_types
            else "bigint" if declared_type == "int" else declared_type
        )

    return {
        name: resolve_type(name, declared_type)
        for name, declared_type in FEED_COLUMNS[feed_type].items()
    }


def _parse_feed_key(feed_dir: str) -> str:
    key = feed_dir.removeprefix("base64url=")
    return "" if key == NULL_PARTITION else unquote(key)


def _read_file_types(paths: Sequence[str]) -> list[str]:
    """Return each file's column types as JSON. Null-typed columns hold no values and are treated as missing."""

    def to_type_name(dtype: pa.DataType) -> str:
        return (
            str(dtype)
            if str(dtype) in _UNSIGNED_TO_SPARK_TYPE
            else from_arrow_type(dtype, prefer_timestamp_ntz=True).simpleString()
        )

    file_types, previous_schema = [], None
    for schema in (read_footer(path).schema for path in paths):
        if previous_schema is None or not schema.equals(previous_schema):
            fields = [
                field
                for field in schema.to_arrow_schema()
                if field.name not in PATH_COLUMNS
            ]
            types_json = json.dumps(
                {
                    field.name: to_type_name(field.type)
                    for field in fields
                    if field.type != pa.null()
                }
            )
        file_types.append(types_json)
        previous_schema = schema
    return file_types

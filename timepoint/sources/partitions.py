"""File operations for an archive partition, and the completeness check shared by all jobs.

A partition is complete once its data.parquet is fully written. Large partitions have additional files, listed in a
manifest. The manifest is written first and data.parquet last, so a directory listing is enough to detect a
partially published partition.
"""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from timepoint.functions.naming import DATA_FILE
from timepoint.sources import files

MANIFEST_FILE = "_parts.txt"


def is_data_file(name: str) -> bool:
    """Return whether archive readers treat a file with this name as data."""
    return name.endswith(".parquet") and not name.startswith((".", "_"))


def list_data_files(directory: str) -> list[str]:
    filenames = [
        entry.base_name
        for entry in files.entries(*files.resolve_filesystem(directory))
        if entry.is_file
    ]
    return list(filter(is_data_file, filenames))


def read_footer(file_path: str) -> pq.FileMetaData:
    filesystem, resolved_path = files.resolve_filesystem(file_path)
    with filesystem.open_input_file(resolved_path) as input_file:
        try:
            return pq.read_metadata(input_file)
        except pa.ArrowInvalid as error:
            raise pa.ArrowInvalid(
                f"{file_path} is not a whole Parquet file."
            ) from error


def row_count(directory: str, filenames: list[str]) -> int | None:
    """Sum the row counts in the files' footers, or return None if any file is missing or truncated."""
    try:
        return sum(read_footer(f"{directory}/{name}").num_rows for name in filenames)
    except (FileNotFoundError, pa.ArrowInvalid):
        return None


def read_manifest(partition_dir: str) -> list[str] | None:
    """Return the filenames in a partition's manifest, or None if it has no manifest. Accepts a path or URL."""
    text = files.read_text_if_present(f"{partition_dir}/{MANIFEST_FILE}")
    filenames = None if text is None else text.splitlines()
    if filenames is not None and not (
        DATA_FILE in filenames
        and all(is_data_file(name) and "/" not in name for name in filenames)
    ):
        raise OSError(
            f"{partition_dir}/{MANIFEST_FILE} is not a list of the partition's files"
        )
    return filenames


def count_rows_if_complete(partition_dir: str) -> int | None:
    """Return the row count, or None if the directory is not a complete partition."""
    return row_count(partition_dir, read_manifest(partition_dir) or [DATA_FILE])


def write_manifest(staging_dir: str) -> bool:
    """Write a manifest marking a staged partition as fully fetched. Return False if there are no data files to list."""
    if filenames := sorted(
        list_data_files(staging_dir), key=lambda name: name == DATA_FILE
    ):
        files.write_text(f"{staging_dir}/{MANIFEST_FILE}", "\n".join(filenames))
    return bool(filenames)


def publish(staging_dir: str, partition_dir: str) -> int | None:
    """Move the files in the staging manifest into the partition, unless it is already complete.

    Returns the result of `count_rows_if_complete`. A retry moves any remaining files. Other data files in the
    partition are hidden because they would cause duplicate rows.
    """
    if (
        num_rows := count_rows_if_complete(partition_dir)
    ) is not None or not files.exists(f"{staging_dir}/{MANIFEST_FILE}"):
        return num_rows
    *part_files, last_file = files.read_text(
        f"{staging_dir}/{MANIFEST_FILE}"
    ).splitlines()
    for name in set(list_data_files(partition_dir)).difference(part_files):
        _hide_file(partition_dir, name)
    if part_files or files.exists(f"{partition_dir}/{MANIFEST_FILE}"):
        files.write_text(
            f"{partition_dir}/{MANIFEST_FILE}", "\n".join([*part_files, DATA_FILE])
        )
    for source_name, name in zip([*part_files, last_file], [*part_files, DATA_FILE]):
        if files.exists(f"{staging_dir}/{source_name}"):
            move_into_partition(f"{staging_dir}/{source_name}", partition_dir, name)
    return count_rows_if_complete(partition_dir)


def move_into_partition(source_path: str, partition_dir: str, name: str) -> None:
    """Move a file into a partition atomically, first hiding any stale checksum that would make Spark reject it."""
    files.make_folder(partition_dir)
    if files.exists(f"{partition_dir}/.{name}.crc"):
        _hide_file(partition_dir, f".{name}.crc")
    files.move(source_path, f"{partition_dir}/{name}")


def _hide_file(directory: str, name: str) -> None:
    """Rename a file so that readers ignore it. It is not deleted because it may belong to another writer."""
    files.move(
        f"{directory}/{name}", f"{directory}/_superseded-{name}-{uuid.uuid4().hex[:8]}"
    )

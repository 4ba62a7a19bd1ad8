"""Backfill a streaming table from an extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, floor, lit

from timepoint.session import scratch_folder, run_concurrently
from timepoint.sources import files
from timepoint.sources.archive import select_stored_columns
from timepoint.sources.extract import Extract
from timepoint.streaming.live import StreamingTable


def replay(extract: Extract, table: StreamingTable, num_chunks: int = 3) -> DataFrame:
    """Stream an extract into `table` in chunks of files, oldest dates first, and return the final table.

    The stream stops after each chunk and resumes from its checkpoint for the next, as it does in a
    scheduled catch-up job. An extract that is already in archive layout is streamed in place.
    """
    if all(
        extract.is_archived(feed_type)
        and files.names_in(f"{extract.folder}/{feed_type}")
        for feed_type in table.feed_types
    ):
        table.catch_up(extract.folder)
        return table.read()
    folder = scratch_folder(extract.spark, "replay")
    pending_path = f"{folder}/pending"
    archive_path = f"{folder}/archive"

    def write_chunks(feed_type: str) -> None:
        df = select_stored_columns(extract.feed(feed_type))
        min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
        if min_date is None:
            # The table is created by its first batch, so write a file even when the feed is empty.
            df.write.parquet(f"{archive_path}/{feed_type}")
            return
        chunk_id = floor(
            datediff("date", lit(min_date))
            * num_chunks
            / ((max_date - min_date).days + 1)
        )
        df.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
            f"{pending_path}/{feed_type}"
        )
        files.make_folder(f"{archive_path}/{feed_type}")

    run_concurrently(extract.spark, write_chunks, table.feed_types)
    filesystem, root = files.resolve_filesystem(folder)
    for chunk_id in range(num_chunks):
        for feed_type in table.feed_types:
            for file in files.entries(
                filesystem, f"{root}/pending/{feed_type}/delivery={chunk_id}"
            ):
                if file.extension == "parquet":
                    filesystem.move(
                        file.path,
                        f"{root}/archive/{feed_type}/{chunk_id}-{file.base_name}",
                    )
        table.catch_up(archive_path)
    return table.read()

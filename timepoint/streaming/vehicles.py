"""Streaming table of each vehicle's last known position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from timepoint.functions.clock import epoch_to_timestamp
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.functions.geo import has_fix
from timepoint.schemas import VEHICLE_KEY
from timepoint.session import configured
from timepoint.sources.tables import upsert_by_key, replace_table
from timepoint.streaming.live import StreamingTable


class LatestVehicleState(StreamingTable):
    """Each vehicle's latest position by event time, so late-arriving rows cannot overwrite a newer position."""

    def start(
        self,
        archive_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        # Every batch writes every state partition, so limit them to one per core.
        with configured(
            self.spark,
            "spark.sql.shuffle.partitions",
            self.spark.sparkContext.defaultParallelism,
        ):
            return super().start(archive_path, interval, files_per_batch)

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        (positions,) = streams
        recency_sort_key = struct(
            "timestamp",
            "feed_timestamp",
            "trip_id",
            "route_id",
            "latitude",
            "longitude",
        )
        states = (
            positions.filter(
                all_not_null("vehicle_id") & all_positive("timestamp") & has_fix()
            )
            .groupBy(*VEHICLE_KEY)
            .agg(
                F.max(recency_sort_key).alias("last"),
                epoch_to_timestamp(F.min("timestamp")).alias("first_seen"),
                count("*").alias("update_count"),
            )
            .select(
                *VEHICLE_KEY,
                epoch_to_timestamp("last.timestamp").alias("event_timestamp"),
                "last.trip_id",
                "last.route_id",
                "last.latitude",
                "last.longitude",
                "first_seen",
                "update_count",
                self.bucket(*VEHICLE_KEY).alias("bucket"),
            )
        )
        return states.writeStream.outputMode("update").foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates the state store on every read of the batch, so materialize it exactly once, even on a replay.
        batch_df = replace_table(batch_df, f"{self.path}/last_batch")
        self.stored("bucket").upsert(batch_id, batch_df, upsert_by_key(VEHICLE_KEY))

    def read(self) -> DataFrame:
        return self.stored("bucket").read().drop("bucket")

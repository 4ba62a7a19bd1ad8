"""Shuffle that co-locates identical windows of a corpus, shared by both exact substring deduplication operators.

Windows are grouped into super-k-mers and sent to their minimiser's bucket in compressed packets. Buckets have a
fixed size, so their number grows with the corpus. Three techniques keep every task small:

- Map-side deduplication: the first task to see duplicates of a super-k-mer records their spans and forwards one copy.
- Skew handling: if too many distinct super-k-mers share a minimiser, its windows are routed by their own hash instead.
- Bounded fan-out: no task writes to more than `fan_out` buckets. A larger corpus is shuffled in several levels, one
  digit of the bucket id at a time, so that packets stay large enough to compress. The keys are then processed in
  as many passes as there are levels, so that shuffle files on disk never exceed one shuffle of the whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    octet_length,
    sort_array,
    struct,
)

from timepoint.llm.buffers import (
    SLICE_BYTES,
    find_run_starts,
    release_memory,
    split_batches,
)
from timepoint.llm.corpus import stored
from timepoint.llm.minimisers import KeySelection, SuperKmers
from timepoint.session import configured

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"

_SPAN_COLUMNS = ["doc_id", "start", "end"]
_PACKET_SCHEMA = "bucket bigint, share bigint, records binary, settled binary"
_BUCKETS_PER_TASK = 4
_MAX_TASKS_PER_CORE = 64

# Bytes sampled per bucket's worth of text when detecting hot minimisers.
# The result only affects routing; every window is compared either way.
_SAMPLED_BYTES = 2**15
_MAX_TRACKED_KEYS = 10_000


@dataclass(frozen=True)
class BucketConfig:
    """Target bytes of input text per bucket, and the maximum number of buckets one task may write to."""

    text_bytes: int = SLICE_BYTES
    fan_out: int = 384


class DuplicateFinder(Protocol):
    """Executor-side operations. Records are super-k-mers with at least the columns of `super_kmers_to_records`."""

    spares_first: bool

    def records(
        self, docs: pa.RecordBatch, selection: KeySelection
    ) -> Iterator[pa.Table]:
        """Yield the super-k-mer records for a batch of documents."""

    def encode(self, records: pa.Table) -> pa.Table:
        """Encode records for the shuffle, preserving their order."""

    def merge(self, packets: list[pa.Table]) -> pa.Table:
        """Merge all packets received by a task into one table of records."""

    def repeats(self, records: pa.Table) -> pa.Table:
        """Return the spans (`doc_id`, `start`, `end`) covered by duplicate windows in a complete bucket."""


def super_kmers_to_records(
    super_kmers: SuperKmers, doc_ids: pa.Array, offsets: np.ndarray, texts: list[bytes]
) -> pa.Table:
    """Convert a batch's super-k-mers to records, with positions relative to the start of each document."""
    doc_indices = np.searchsorted(offsets, super_kmers.start, "right") - 1
    start = (super_kmers.start - offsets[doc_indices]).astype(np.int32)
    end = (super_kmers.end - offsets[doc_indices]).astype(np.int32)
    text = pa.array(texts, pa.binary())
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": start,
            "end": end,
            "route": super_kmers.key,
            "text": text,
        }
    )


def find_duplicate_spans(
    texts: DataFrame, finder: DuplicateFinder, buckets: BucketConfig
) -> DataFrame:
    """Return the `spans` to remove from each `doc_id` that has any, as merged, sorted, half-open intervals."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / buckets.text_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_levels = max(1, math.ceil(math.log(n_buckets, buckets.fan_out)))
    width = math.ceil((n_buckets / n_levels) ** (1 / n_levels))
    hot_keys = (
        _hot_minimisers(texts, finder, buckets)
        if total_bytes > buckets.text_bytes
        else ()
    )
    spans_by_pass = [
        _shuffle_and_find_spans(
            texts,
            finder,
            buckets,
            KeySelection(hot_keys, pass_index, n_levels),
            width,
            n_levels,
        )
        for pass_index in range(n_levels)
    ]
    with configured(
        texts.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        materialised_spans = [stored(spans, "spans") for spans in spans_by_pass[:-1]]
        return stored(
            _merge_overlapping_spans(
                reduce(DataFrame.unionByName, materialised_spans, spans_by_pass[-1])
            ),
            "spans",
        )


def _shuffle_and_find_spans(
    texts: DataFrame,
    finder: DuplicateFinder,
    buckets: BucketConfig,
    selection: KeySelection,
    width: int,
    n_levels: int,
) -> DataFrame:
    """Shuffle the selected windows into `width` ** `n_levels` buckets and return the spans of the duplicates."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(n_cores, width**n_levels // _BUCKETS_PER_TASK),
        n_cores * _MAX_TASKS_PER_CORE,
    )

    def group_by_bucket(packets: DataFrame, remaining_levels: int = 0) -> GroupedData:
        """Assign groups to tasks round-robin; hash partitioning so few would give some tasks three times the load."""
        with_task_id = packets.withColumn(
            "task",
            ((col("bucket") * width**remaining_levels + col("share")) % n_tasks).cast(
                "int"
            ),
        )
        return with_task_id.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket", "share"
        )

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_tables = (
            table
            for docs in split_batches(batches, buckets.text_bytes)
            for table in finder.records(docs, selection)
        )
        for batch_index, records in enumerate(record_tables):
            yield _partition_into_packets(
                finder,
                records,
                [],
                0,
                hash((TaskContext.get().partitionId(), batch_index)),
                width,
                n_levels - 1,
            )

    def shuffle_next_level(packets: DataFrame, remaining_levels: int) -> DataFrame:
        def repartition_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            _, bucket, share = (field.as_py() for field in key)
            records = finder.merge(_deserialize_tables(group["records"]))
            return pa.table(
                _partition_into_packets(
                    finder,
                    records,
                    _deserialize_tables(group["settled"]),
                    bucket,
                    share,
                    width,
                    remaining_levels,
                )
            )

        return group_by_bucket(packets, remaining_levels).applyInArrow(
            repartition_group, _PACKET_SCHEMA
        )

    def find_bucket_spans(packets: pa.Table) -> pa.Table:
        span_tables = [
            finder.repeats(finder.merge(_deserialize_tables(packets["records"]))),
            *_deserialize_tables(packets["settled"]),
        ]
        release_memory()
        schema = pa.schema([(name, pa.int64()) for name in _SPAN_COLUMNS])
        return pa.concat_tables(
            [spans.select(_SPAN_COLUMNS).cast(schema) for spans in span_tables]
        ).combine_chunks()

    # Map-side deduplication depends on which documents share a batch, so sort to make task retries deterministic.
    packets = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_packets, _PACKET_SCHEMA
    )
    for remaining_levels in reversed(range(n_levels - 1)):
        packets = shuffle_next_level(packets, remaining_levels)
    return group_by_bucket(packets).applyInArrow(
        find_bucket_spans, "doc_id bigint, start bigint, end bigint"
    )


def _hot_minimisers(
    texts: DataFrame, finder: DuplicateFinder, buckets: BucketConfig
) -> tuple[int, ...]:
    def compute_record_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for docs in split_batches(batches, buckets.text_bytes):
            for records in finder.records(docs, KeySelection()):
                distinct, _ = _deduplicate_records(records, finder.spares_first)
                yield from pa.table(
                    {
                        "key": distinct["route"],
                        "size": pc.binary_length(distinct["text"]),
                    }
                ).to_batches()

    fraction = min(1.0, _SAMPLED_BYTES / buckets.text_bytes)
    hot_keys = (
        texts.sample(fraction, seed=0)
        .mapInArrow(compute_record_sizes, "key bigint, size int")
        .groupBy("key")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") > fraction * buckets.text_bytes * _BUCKETS_PER_TASK)
        .orderBy(desc("size"))
    )
    return tuple(row.key for row in hot_keys.take(_MAX_TRACKED_KEYS))


def _partition_into_packets(
    finder: DuplicateFinder,
    records: pa.Table,
    settled: list[pa.Table],
    bucket: int,
    share: int,
    width: int,
    remaining_levels: int,
) -> pa.RecordBatch:
    """Partition records into packets by base-`width` digit `remaining_levels` of their routing key (0 is the lowest).

    Spans already known to be duplicates (`settled`) can go to any bucket. They are attached to an arbitrary packet
    to avoid skew when a passage appears in a large fraction of the corpus.
    """
    records, duplicate_spans = _deduplicate_records(records, finder.spares_first)
    stride = width**remaining_levels
    packets = [
        [
            bucket * width + digit,
            share % stride,
            _serialize_table(finder.encode(partition)),
            None,
        ]
        for digit, partition in _partition_by_digit(records, width, stride)
    ]
    target_packet = packets[
        hash((bucket, pc.min(records["doc_id"]).as_py())) % len(packets)
    ]
    target_packet[-1] = _serialize_table(
        pa.concat_tables([*settled, duplicate_spans]).combine_chunks()
    )
    column_types = {
        "bucket": pa.int64(),
        "share": pa.int64(),
        "records": pa.binary(),
        "settled": pa.binary(),
    }
    return pa.record_batch(
        [list(column) for column in zip(*packets)], pa.schema(column_types)
    )


def _partition_by_digit(
    records: pa.Table, width: int, stride: int
) -> Iterator[tuple[int, pa.Table]]:
    digits, remainders = np.divmod(
        records["route"].to_numpy() % (width * stride), stride
    )
    order = np.argsort(digits, kind="stable")
    records = records.set_column(
        records.schema.get_field_index("route"), "route", pa.array(remainders)
    ).take(order)
    run_starts = find_run_starts(digits[order]).tolist()
    for start, end in zip(run_starts, [*run_starts[1:], len(records)]):
        yield int(digits[order[start]]), records[start:end]


def _deduplicate_records(
    records: pa.Table, keep_first: bool
) -> tuple[pa.Table, pa.Table]:
    """Return the earliest record for each distinct text, in input order, and the spans covered by duplicates."""
    doc_id, start, end = (records[name].to_numpy() for name in _SPAN_COLUMNS)
    text_ids = records["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    corpus_order = np.lexsort((start, doc_id))
    _, first_indices, counts = np.unique(
        text_ids[corpus_order], return_index=True, return_counts=True
    )
    is_first = np.zeros(len(records), bool)
    is_first[corpus_order[first_indices]] = True
    duplicate_rows = corpus_order[
        (~is_first if keep_first else counts[text_ids] > 1)[corpus_order]
    ]
    is_contiguous = (doc_id[duplicate_rows[1:]] == doc_id[duplicate_rows[:-1]]) & (
        start[duplicate_rows[1:]] <= end[duplicate_rows[:-1]]
    )
    first_rows = np.delete(duplicate_rows, np.flatnonzero(is_contiguous) + 1)
    last_rows = np.delete(duplicate_rows, np.flatnonzero(is_contiguous))
    spans = pa.table(
        {
            "doc_id": doc_id[first_rows],
            "start": start[first_rows],
            "end": end[last_rows],
        }
    )
    return records.filter(is_first), spans


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_tables(packets: pa.ChunkedArray) -> list[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return [
        pa.ipc.open_stream(packet, options=options).read_all()
        for packet in packets.drop_null().to_pylist()
    ]


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )

"""Pack tokenized documents into fixed-length sequences by solving a cutting-stock problem.

Only a histogram of piece lengths is collected to the driver. The resulting patterns assign a position to the
n-th piece of each length, so a piece can be placed using only its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
)

from timepoint.llm.buffers import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    split_batches,
)
from timepoint.llm.corpus import get_document_texts, stored
from timepoint.llm.cutting_stock import Pattern, plan_patterns
from timepoint.llm.encoding import TOKEN_ID_BYTES, WordCachingEncoder
from timepoint.llm.vocabularies import make_cached_loader
from timepoint.operators.joins import join_lookup

_SLICE_BYTES = 2 * 2**20
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, part bigint, rank bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    eos_token_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and pack all tokens into sequences of at most `capacity`.

    A long document is split into full sequences and one remainder. No other splits are made unless padding would
    exceed both one sequence and `max_padding` as a fraction of all tokens. In that case, the least-filled patterns
    are compacted to remove their padding, and their pieces are split at sequence boundaries.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset`, and its `ids` as little-endian 32-bit integers. Sequences are numbered from 0 and
    filled contiguously; any space left at the end is padding. Planning uses memory quadratic in `capacity`.

    A null or empty text yields only `eos_token_id`. Pieces of equal length are placed in input order.
    Other columns are ignored, and null and duplicate ids are handled by `deduplicate_by_doc_id`.
    Texts are never truncated, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    pieces = stored(
        _tokenize_and_split(
            get_document_texts(docs), tokenizer_path, capacity, eos_token_id
        ),
        "pieces",
    )

    # Offset local ranks by earlier partitions' counts, so a frequent length needs no window over all its pieces.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    counts = stored(
        pieces.groupBy("length", "part").count().withColumn("before", rank_offset),
        "lengths",
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        demand[length] = count

    plan = plan_patterns(demand)
    compacted_patterns = _select_patterns_to_compact(plan, capacity, max_padding)
    position = _compute_global_offset(
        docs.sparkSession,
        _slots(plan, compacted_patterns, demand),
        demand,
        col("before") + col("rank"),
    )
    placed_pieces = join_lookup(
        pieces, counts.drop("count"), ["length", "part"]
    ).withColumn("position", position)
    return (
        _split_at_sequence_boundaries(placed_pieces, capacity)
        if compacted_patterns
        else placed_pieces
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        expr(f"position div {capacity}").alias("sequence_id"),
        (col("position") % capacity).alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its unpadded `ids`, and its pieces' `offsets` and `doc_ids` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    pieces_col = col("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                pieces_col["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            pieces_col["offset"].alias("offsets"),
            pieces_col["doc_id"].alias("doc_ids"),
        )
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize and split texts in one pass, ranking the pieces of each length within their input partition."""
    get_encoder = make_cached_loader(
        texts.sparkSession, tokenizer_path, WordCachingEncoder
    )
    eos_bytes = eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_rank = np.zeros(capacity + 1, np.int64)
        for docs in split_batches(batches, _SLICE_BYTES):
            ids, offsets = flatten_to_bytes(
                pc.binary_join_element_wise(
                    get_encoder().encode(docs["text"]), eos_bytes, b""
                )
            )
            token_counts = np.diff(offsets) // TOKEN_ID_BYTES
            pieces_per_doc = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(docs)), pieces_per_doc)
            start = (
                concat_ranges(np.zeros_like(token_counts), pieces_per_doc) * capacity
            )
            length = np.minimum(token_counts[doc_indices] - start, capacity)
            length_counts = np.bincount(length, minlength=capacity + 1)
            rank = np.empty_like(length)
            rank[np.argsort(length, kind="stable")] = concat_ranges(
                next_rank, length_counts
            )
            next_rank += length_counts
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_indices],
                    "part": np.full_like(length, TaskContext.get().partitionId()),
                    "rank": rank,
                    "ids": to_binary_array(
                        ids, sizes_to_offsets(length * TOKEN_ID_BYTES)
                    ),
                }
            )

    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


def _select_patterns_to_compact(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> set[Pattern]:
    """Return the patterns that must be compacted to meet the padding limit. Typical text needs none."""
    padding = {
        pattern: (capacity - sum(pattern)) * count for pattern, count in plan.items()
    }
    total_tokens = capacity * plan.total() - sum(padding.values())
    excess_padding = sum(padding.values()) - max(max_padding * total_tokens, capacity)
    selected = set()
    for pattern in sorted(plan, key=sum):
        if excess_padding > 0:
            selected.add(pattern)
            excess_padding -= padding[pattern]
    return selected


def _slots(
    plan: Counter[Pattern], compacted_patterns: set[Pattern], demand: np.ndarray
) -> np.ndarray:
    """Build the slot lookup table, with one column per (pattern, length) pair.

    Columns are sorted by the index of their first piece, with pieces indexed in order of length. A plan has only
    a few patterns per length, so the table size is bounded by the capacity regardless of corpus size.
    """
    slots = []
    next_piece = sizes_to_offsets(demand)
    position = 0
    for pattern in sorted(
        plan, key=lambda pattern: (pattern in compacted_patterns, pattern)
    ):
        stride = sum(pattern) if pattern in compacted_patterns else len(demand) - 1
        for length, multiplicity in Counter(pattern).items():
            slots.append(
                (
                    next_piece[length],
                    multiplicity,
                    position + sum(pattern[: pattern.index(length)]),
                    stride,
                )
            )
            next_piece[length] += multiplicity * plan[pattern]
        position += stride * plan[pattern]
    return np.array(sorted(slots), np.int64).T


def _compute_global_offset(
    spark: SparkSession, slots: np.ndarray, demand: np.ndarray, rank: Column
) -> Column:
    """Compute each piece's start offset in the concatenation of all sequences from its `length` and rank."""
    slots_broadcast = spark.sparkContext.broadcast((sizes_to_offsets(demand), slots))

    @arrow_udf("bigint")
    def compute_position(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length_offsets, (first_piece, multiplicity, first_position, stride) = (
            slots_broadcast.value
        )
        piece_index = length_offsets[lengths.to_numpy()] + ranks.to_numpy()
        slot = np.searchsorted(first_piece, piece_index, "right") - 1
        repetition, index_in_slot = np.divmod(
            piece_index - first_piece[slot], multiplicity[slot]
        )
        return pa.array(
            first_position[slot]
            + repetition * stride[slot]
            + index_in_slot * lengths.to_numpy()
        )

    return compute_position("length", rank)


def _split_at_sequence_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    remaining_capacity = capacity - col("position") % capacity
    split_offset = col("skipped")
    split_offsets = array_compact(
        array(lit(0), when(col("length") > remaining_capacity, remaining_capacity))
    )
    return (
        pieces.withColumn("skipped", explode(split_offsets))
        .withColumns({name: col(name) + split_offset for name in ("start", "position")})
        .withColumn("length", least(col("length") - split_offset, remaining_capacity))
        .withColumn(
            "ids",
            substring(
                "ids", split_offset * TOKEN_ID_BYTES + 1, col("length") * TOKEN_ID_BYTES
            ),
        )
    )

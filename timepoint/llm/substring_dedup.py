"""Removing passages that occur more than once, by super-k-mer partitioning.

Consecutive windows of words that share a minimiser form a super-k-mer. It travels to its minimiser's bucket as
one packed string, so a word is sent about three times instead of once per window. The bucket unpacks the
windows and counts them by sorting. Hashes only choose buckets and presort; equality is decided on the words.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from timepoint.llm.buffers import (
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    find_run_starts,
    concat_ranges,
)
from timepoint.llm.corpus import deduplicate_by_doc_id
from timepoint.llm.minimisers import (
    KeySelection,
    compute_rolling_hashes,
    iter_super_kmers,
)
from timepoint.llm.repeats import (
    EMPTY_SPANS_SQL,
    BucketConfig,
    find_duplicate_spans,
    super_kmers_to_records,
)
from timepoint.llm.words import NON_WHITESPACE_PATTERN
from timepoint.operators.joins import join_lookup

_SPACE = ord(" ")
_WINDOW_BATCH_SIZE = 2**14


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Remove each word that lies in a window of `min_words` which also starts anywhere else in the corpus.

    All occurrences go, the first too, and windows are judged on the input. Words are compared as they are,
    whatever blanks part them. Returns `doc_id`, the removed `spans` of word numbers, the remaining `text` with
    its own spacing, and the whole input row as the struct `source_row`, so that no column name can clash.

    A text that loses nothing comes back unchanged, null included; one that loses all words is empty.
    `one_row_per_document` settles null and repeated ids.
    Texts of any length are taken whole, and an empty table gives an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    rows = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("bigint"), struct("*").alias("source_row")
    )
    text = col("source_row.text")
    spans = col("spans")
    texts = rows.select("doc_id", coalesce(text, lit("")).alias("text"))
    found = join_lookup(
        rows,
        find_duplicate_spans(texts, _WindowCounter(min_words), buckets),
        ["doc_id"],
        "left",
    )
    kept = coalesce(
        _remove_word_spans(when(spans.isNotNull(), make_valid_utf8(text)), spans), text
    )
    return found.select(
        "doc_id",
        coalesce(spans, expr(EMPTY_SPANS_SQL)).alias("spans"),
        kept.alias("text"),
        "source_row",
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def cut(text: str, spans: list[dict]) -> str:
        # Blanks stand at the even places and words at the odd ones. A word takes the blanks after it along.
        parts = re.split(f"({NON_WHITESPACE_PATTERN})", text)
        for span in reversed(spans):
            is_last = 2 * span["end"] + 1 == len(parts)
            del parts[2 * span["start"] + (not is_last) : 2 * span["end"] + 1]
        return "".join(parts)

    @arrow_udf("string")
    def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [cut(text, removed) if removed else None for text, removed in rows],
            pa.string(),
        )

    # Otherwise a filter on the result would get a copy of this step, and every task a second Python worker.
    return cut_words.asNondeterministic()(text, spans)


def _dictionary_encode_words(
    packed: np.ndarray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of bytes in which one space follows each, and their edges."""
    edges = np.append(0, np.flatnonzero(packed == _SPACE) + 1)
    return to_binary_array(packed, edges).dictionary_encode(), edges


@dataclass(frozen=True)
class _WindowCounter:
    """A record's text is its super-k-mer: the words, each followed by one space."""

    window: int
    spares_first = False

    def records(self, docs: pa.RecordBatch, wanted: KeySelection) -> Iterator[pa.Table]:
        data, byte_edges = flatten_to_bytes(
            pc.binary_join_element_wise(docs["text"].cast(pa.binary()), b"", b" ")
        )
        in_word = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        ends_word = ~in_word & np.append(False, in_word[:-1])
        packed = np.where(in_word, data, _SPACE)[in_word | ends_word]
        words, offsets = _dictionary_encode_words(packed)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        edges = np.searchsorted(np.flatnonzero(ends_word), byte_edges)
        text = packed.tobytes()
        for found in iter_super_kmers(
            hashes[words.indices.to_numpy()],
            edges,
            self.window,
            -(-self.window // 7),
            wanted,
        ):
            texts = [
                text[start:end]
                for start, end in zip(
                    offsets[found.start].tolist(), offsets[found.end].tolist()
                )
            ]
            yield super_kmers_to_records(found, docs["doc_id"], edges, texts)

    def encode(self, records: pa.Table) -> pa.Table:
        return records

    def merge(self, packets: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(packets).combine_chunks()

    def repeats(self, records: pa.Table) -> pa.Table:
        doc_id, start, end = (
            records[name].to_numpy() for name in ("doc_id", "start", "end")
        )
        words = _dictionary_encode_words(
            flatten_to_bytes(records["text"].combine_chunks())[0]
        )[0].indices.to_numpy()
        edges = sizes_to_offsets(end - start)
        windows = concat_ranges(edges[:-1], end - start - self.window + 1)
        blocks = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
        hashes = [
            compute_rolling_hashes(words[own[0] : own[-1] + self.window], self.window)[
                own - own[0]
            ]
            for own in blocks
        ]
        windows = windows[_is_duplicated(np.concatenate(hashes))]
        spelled_out = sliding_window_view(words, self.window)[windows]
        windows = windows[
            _is_duplicated(spelled_out.view(f"V{words.itemsize * self.window}").ravel())
        ]

        # All windows of a record contain its minimiser, so its repeated ones cover a single span.
        owners = np.searchsorted(edges, windows, "right") - 1
        places = windows - edges[owners] + start[owners]
        heads = find_run_starts(owners)
        last = np.maximum.reduceat(places, heads) + self.window
        return pa.table(
            {"doc_id": doc_id[owners[heads]], "start": places[heads], "end": last}
        )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ordered = values[order]
    equal = np.flatnonzero(ordered[1:] == ordered[:-1])
    again = np.zeros(len(values), bool)
    again[order[equal]] = again[order[equal + 1]] = True
    return again

"""Tests for byte-level and word-level exact substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    collect_by_id,
    expand_spans,
    documents,
    generate_text,
    read_sample_rows,
    table,
    generate_overlapping_texts,
    with_conflicting_columns,
)
from timepoint.llm import queries, repeats
from timepoint.llm.buffers import sizes_to_offsets
from timepoint.llm.minimisers import KeySelection, iter_super_kmers
from timepoint.llm.repeats import BucketConfig
from timepoint.llm.substring_dedup import remove_repeated_passages
from timepoint.llm.suffix_dedup import remove_earlier_strings
from timepoint.llm.suffix_runs import common_prefixes, merge_runs

# Small enough to force a three-level exchange and turn common passages into hot keys.
TINY_BUCKET_CONFIG = BucketConfig(text_bytes=600, fan_out=6)


def find_duplicate_byte_positions(texts: list[str | None], size: int) -> list[set[int]]:
    seen, duplicate_positions = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_positions.append(set())
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_positions[-1].update(range(start, start + size))
            seen.add(data[start : start + size])
    return duplicate_positions


def find_duplicate_word_positions(texts: list[str | None], size: int) -> list[set[int]]:
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[start : start + size] for start in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        {start + offset for start in doc_starts for offset in range(size)}
        for doc_starts in starts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1).map(sorted),
        min_size=1,
    )
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    strings = sum(runs, [])
    lcps = sum(map(common_prefixes, runs), [])
    order, merged_lcps = merge_runs(
        strings, lcps, sizes_to_offsets(list(map(len, runs))).tolist()
    )
    sorted_strings = sorted(strings)
    assert [strings[index] for index in order] == sorted_strings and sorted(
        order
    ) == list(range(len(strings)))
    assert merged_lcps == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


def test_super_kmers_cover_each_window_once_and_split_hot_keys():
    texts = np.random.default_rng(1).integers(99, size=(700, 100))
    texts[:, 30:70] = np.arange(40)
    symbols = texts.ravel()
    offsets = sizes_to_offsets([100] * 700)

    def count_by_key(hot_keys: list[int]) -> Counter:
        batches = [
            batch
            for part in range(3)
            for batch in iter_super_kmers(
                symbols, offsets, 30, 6, KeySelection(tuple(hot_keys), part, 3)
            )
        ]
        starts = [
            i
            for batch in batches
            for start, end in zip(batch.start, batch.end)
            for i in range(start, end - 29)
        ]
        assert sorted(starts) == [
            offset + i for offset in offsets[:-1] for i in range(71)
        ]
        distinct = {
            (key, symbols[start:end].tobytes())
            for batch in batches
            for start, end, _, key in zip(*batch)
        }
        return Counter(key for key, _ in distinct)

    hot_keys = [key for key, count in count_by_key([]).items() if count > 20]
    assert hot_keys and max(count_by_key(hot_keys).values()) <= 20


@pytest.mark.parametrize(
    "size, buckets",
    [
        (100, BucketConfig()),
        (100, TINY_BUCKET_CONFIG),
        (7, BucketConfig(20_000, 2)),
        (1, BucketConfig()),
    ],
)
def test_byte_level_dedup_matches_reference(spark, size, buckets):
    texts = generate_overlapping_texts(seed=size)
    result = collect_by_id(
        remove_earlier_strings(
            with_conflicting_columns(documents(spark, texts)), size, buckets
        )
    )
    assert len(result) == len(texts)
    for doc_id, removed in enumerate(find_duplicate_byte_positions(texts, size)):
        data = (texts[doc_id] or "").encode()
        assert expand_spans(result[doc_id]["spans"]) == sorted(removed)
        assert result[doc_id]["kept"] == bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


@pytest.mark.parametrize(
    "size, buckets",
    [(35, BucketConfig()), (20, TINY_BUCKET_CONFIG), (1, BucketConfig())],
)
def test_word_level_dedup_matches_reference(spark, size, buckets):
    texts = generate_overlapping_texts(seed=size)
    result = collect_by_id(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, texts)), size, buckets
        )
    )
    for doc_id, removed in enumerate(find_duplicate_word_positions(texts, size)):
        row, words = result[doc_id], (texts[doc_id] or "").encode().split()
        assert (
            expand_spans(row["spans"]) == sorted(removed)
            and row["source_row"]["spans"] == "extra"
        )
        assert (row["text"] or "").encode().split() == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row["text"] == texts[doc_id]


def test_detects_hot_minimisers_in_common_passage(spark, monkeypatch):
    hot_keys = []
    find_hot_keys = repeats._hot_minimisers
    monkeypatch.setattr(
        repeats,
        "_hot_minimisers",
        lambda *args: hot_keys.extend(find_hot_keys(*args)) or hot_keys,
    )
    remove_earlier_strings(
        documents(spark, generate_overlapping_texts(seed=100)),
        buckets=BucketConfig(600),
    )
    assert hot_keys


def test_word_level_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = ["a\tb  x y z\n\nc", " x y z d ", "e\nx y z\n", "x y z"]
    result = collect_by_id(remove_repeated_passages(documents(spark, texts), 3))
    assert [result[doc_id]["text"] for doc_id in range(4)] == [
        "a\tb  c",
        " d ",
        "e",
        "",
    ]


def test_deduplicates_very_long_texts(spark):
    long_text = generate_text(random.Random(2), 120_000)
    texts = [long_text, f"{long_text[-40_000:]} {'ab ' * 150_000}"]
    byte_result = collect_by_id(remove_earlier_strings(documents(spark, texts)))
    word_result = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    for doc_id, (byte_positions, word_positions) in enumerate(
        zip(
            find_duplicate_byte_positions(texts, 100),
            find_duplicate_word_positions(texts, 35),
        )
    ):
        assert expand_spans(byte_result[doc_id]["spans"]) == sorted(byte_positions)
        assert expand_spans(word_result[doc_id]["spans"]) == sorted(word_positions)


@pytest.mark.parametrize("remove", [remove_earlier_strings, remove_repeated_passages])
def test_handles_duplicate_doc_ids_and_empty_input(spark, remove):
    text = generate_text(random.Random(3), 80)
    df = table(
        spark,
        [(1, text), (1, text), (1, None), (None, text)],
        "doc_id bigint, text string",
    )
    assert [(row.doc_id, row.spans) for row in remove(df).collect()] == [(1, [])]
    assert remove(documents(spark, [])).isEmpty()


def test_suffix_array_dedup_matches_reference_on_sample_corpus(spark, small):
    rows = sorted(
        read_sample_rows(small.folder, "documents"), key=lambda row: row["doc_id"]
    )
    result = collect_by_id(queries.suffix_array_dedup(spark, small.folder))
    for row, removed in zip(
        rows, find_duplicate_byte_positions([row["text"] for row in rows], 100)
    ):
        data = row["text"].encode()
        assert result[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_bytes": len(data),
            "n_removed": len(removed),
            "n_spans": sum(position - 1 not in removed for position in removed),
            "kept_sha256": hashlib.sha256(
                bytes(b for i, b in enumerate(data) if i not in removed)
            ).hexdigest(),
        }

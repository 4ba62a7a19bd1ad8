"""Tests for the compiled transducer's token counts against the `tokenizers` library."""

import random
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from timepoint.llm import queries, token_counts
from timepoint.llm.token_counts import count_tokens, count_tokens_by_prefix_scan
from timepoint.llm.transducer import CountingTransducer
from timepoint.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path


@pytest.fixture(scope="module")
def machine() -> CountingTransducer:
    return CountingTransducer(
        Path(get_tokenizer_path(WORD_BPE_FILE)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


TEXT_FRAGMENTS = st.sampled_from(
    [*"'strevmld aeinoS.!-1\ńİß", "<|endoftext|>", "<|", "the", "ing", "</w>"]
)
TEXT_FRAGMENTS |= st.text(max_size=3)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=4
    ),
    st.integers(1, 40),
)
def test_counts_match_tokenizer_for_any_text_and_chunk_length(
    machine, library_counts, texts, chunk_length
):
    assert count_tokens_by_prefix_scan(
        machine, texts, chunk_length
    ).tolist() == library_counts(texts)


def test_counts_match_tokenizer_for_words_spanning_many_chunks(machine, library_counts):
    letters = "".join(random.Random(1).choices("etaoins", k=20_000))
    texts = ["b" + "a" * 20_001, "ha" * 5_000, "!" * 9_999, "." + "-" * 3_000, letters]
    assert count_tokens_by_prefix_scan(machine, texts, 97).tolist() == library_counts(
        texts
    )


def test_counts_match_tokenizer_across_unicode_range(machine, library_counts):
    code_points = [
        cp
        for cp in (*range(0x3000), *range(0x3000, sys.maxunicode, 211))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "a".join(map(chr, code_points[i : i + 50]))
        for i in range(0, len(code_points), 50)
    ]
    assert count_tokens_by_prefix_scan(machine, texts).tolist() == library_counts(texts)


def test_transition_cache_resets_when_full(machine, library_counts, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 0)
    assert count_tokens_by_prefix_scan(
        machine, ["timetables"]
    ).tolist() == library_counts(["timetables"])
    assert len(machine.transitions) < 20


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(
            Path(get_tokenizer_path(BYTE_BPE_FILE)).read_text(encoding="utf-8")
        )


def test_count_tokens_handles_edge_cases_and_empty_input(spark, library_counts):
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_text(random.Random(1), 200_000)]
    df = table(
        spark,
        [(None, text, "old") for text in texts],
        "doc_id bigint, text string, n_tokens string",
    )
    result = count_tokens(df, get_tokenizer_path(WORD_BPE_FILE)).collect()
    assert len(result) == len(texts)
    assert [row.n_tokens for row in result] == library_counts(
        [row.text for row in result]
    )
    assert count_tokens(
        documents(spark, []), get_tokenizer_path(WORD_BPE_FILE)
    ).isEmpty()


def test_counts_match_tokenizer_on_sample_corpus(spark, medium, library_counts):
    rows = read_sample_rows(medium.folder, "documents")
    result = collect_by_id(queries.token_counts(spark, medium.folder))
    for row, count in zip(rows, library_counts([row["text"] for row in rows])):
        assert list(result[row["doc_id"]].values()) == [
            row["doc_id"],
            len(row["text"].encode()),
            count,
            count > 2048,
        ]

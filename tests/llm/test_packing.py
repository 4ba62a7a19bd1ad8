"""Test that sequence packing round-trips all token IDs and that the linear program reaches known optima."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.cutting_stock import plan_patterns, solve_relaxation
from timepoint.llm.encoding import WordCachingEncoder
from timepoint.llm.packing import assemble_sequences, pack_documents
from timepoint.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path


def make_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def assert_valid_packing(
    pieces: list[dict], texts: dict[int, str | None], capacity: int
) -> float:
    """Assert that every token is in exactly one piece and that sequences have no gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    ids_by_doc = {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for key, text in texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        expected = np.array(
            token_ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        ).tobytes()
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert (
            piece["ids"] == expected
            if "ids" in piece
            else piece["ids_crc32"] == zlib.crc32(expected)
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {key: len(token_ids) for key, token_ids in ids_by_doc.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_lp_relaxation_reaches_known_optimum():
    demand = make_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert sum(solve_relaxation(demand, tolerance=0).values()) == pytest.approx(452.25)
    assert plan_patterns(demand).total() <= 454


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for this input.
    assert (
        plan_patterns(
            make_histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
        ).total()
        == 9000
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_plan_allocates_one_slot_per_item(counts):
    slot_counts = Counter()
    for pattern, n_sequences in plan_patterns(make_histogram(40, counts)).items():
        assert 0 < sum(pattern) <= 40 and n_sequences > 0
        for length in pattern:
            slot_counts[length] += n_sequences
    assert slot_counts == counts


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, WORD_BPE_FILE])
def encoders(request) -> tuple[WordCachingEncoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return WordCachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


TEXT_FRAGMENTS = st.sampled_from(
    [*"  \n\t'sa1.<  é", "<|endoftext|>", " the", "\n\n"]
) | st.text(max_size=3)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    short_texts = [generate_text(rng, rng.randrange(30)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *["a tie"] * 150,
        *short_texts,
        generate_text(rng, 40_000),
    ]
    pieces = pack_documents(
        with_conflicting_columns(documents(spark, texts)),
        get_tokenizer_path(BYTE_BPE_FILE),
        capacity=64,
    )
    rows = pieces.toArrow().to_pylist()
    assert assert_valid_packing(rows, dict(enumerate(texts)), 64) < 0.01

    expected = defaultdict(bytes)
    for piece in sorted(rows, key=lambda piece: piece["offset"]):
        expected[piece["sequence_id"]] += piece["ids"]
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    } == expected


def test_splits_short_documents_only_when_padding_exceeds_limit(spark):
    texts = [*["x " * 19 + "x"] * 100, *["x " * 9 + "x"] * 30]
    pack_args = (documents(spark, texts), get_tokenizer_path(BYTE_BPE_FILE), 32)
    unsplit, split = (
        pack_documents(*pack_args, max_padding=ratio).toArrow().to_pylist()
        for ratio in (1, 0.01)
    )
    assert len(unsplit) == len(texts) and assert_valid_packing(
        unsplit, dict(enumerate(texts)), 32
    ) == pytest.approx(770 / 3200)
    assert (
        len(split) < 1.5 * len(texts)
        and assert_valid_packing(split, dict(enumerate(texts)), 32) < 0.01
    )


def test_deduplicates_by_doc_id_and_handles_empty_input(spark):
    docs = table(
        spark, [(1, "b"), (1, "b"), (1, "a"), (None, "c")], "doc_id bigint, text string"
    )
    assert_valid_packing(
        pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE)).toArrow().to_pylist(),
        {1: "b"},
        1024,
    )
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(BYTE_BPE_FILE)
    ).isEmpty()


def test_packs_sample_corpus_with_low_padding(spark, medium):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(medium.folder, "documents")
    }
    assert (
        assert_valid_packing(
            queries.packed_pieces(spark, medium.folder).toArrow().to_pylist(),
            texts,
            1024,
        )
        < 0.005
    )

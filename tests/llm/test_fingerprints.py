"""Test bottom-k sketches against exact shingle sets."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from timepoint.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
)


def hashes_of(text: str | None) -> set[int]:
    words = (text or "").lower().encode().split()
    shingles = (
        b" ".join(words[i : i + 5])
        for i in range(max(len(words) - 4, min(len(words), 1)))
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(shingle, 42), "big", signed=True)
        for shingle in shingles
    }


def test_sketch_contains_smallest_hashes_of_full_text(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(rng, size)
            for size in (4, 5, 6, 131, 132, 133, 4100, 4101, 200_000)
        ],
    ]
    result = collect_by_id(
        fingerprint_documents(documents(spark, texts).withColumn("sketch", lit("old")))
    )
    for doc_id, hashes in enumerate(map(hashes_of, texts)):
        assert result[doc_id]["sketch"] == sorted(hashes)[:128]
        assert result[doc_id]["distinct_shingles"] == pytest.approx(
            len(hashes), rel=0.3 * (len(hashes) >= 128)
        )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_estimates_are_within_tolerance_and_exact_for_short_texts(spark):
    words = generate_text(random.Random(2), 4000).split()
    slice_bounds = [
        (0, 2000, 0, 2000),
        (0, 2000, 1000, 3000),
        (0, 1000, 0, 4000),
        (0, 2000, 2000, 4000),
        (0, 40, 20, 60),
    ]
    pairs = [
        (" ".join(words[a:b]), " ".join(words[c:d])) for a, b, c, d in slice_bounds
    ]
    left, right = col("one"), col("other")
    sketches = table(
        spark, [*pairs, (None, ""), ("", "word")], "a string, b string"
    ).withColumns({"one": sketch(col("a")), "other": sketch(col("b"))})
    for a, b, jaccard, containment, union in sketches.select(
        "a",
        "b",
        estimate_jaccard(left, right),
        estimate_containment(left, right),
        merge(left, right),
    ).collect():
        a, b = hashes_of(a), hashes_of(b)
        tolerance = 0.12 if len(a | b) > 128 else 1e-12
        assert jaccard == pytest.approx(
            len(a & b) / len(a | b) if a | b else 1, abs=tolerance
        )
        assert containment == pytest.approx(
            len(a & b) / len(a) if a else 1, abs=tolerance
        )
        assert union == sorted(a | b)[:128]


def test_merges_sketches_by_key(spark):
    rng = random.Random(3)
    rows = [
        *[("hot", generate_text(rng, 60)) for _ in range(50)],
        *[(None, "the same part")] * 2,
        ("blank", None),
    ]
    merged = merge_sketches_by_key(
        fingerprint_documents(table(spark, rows, "source string, text string")),
        "source",
    )
    assert dict(merged.collect()) == {
        source: sorted(
            set().union(*[hashes_of(text) for key, text in rows if key == source])
        )[:128]
        for source, _ in rows
    }

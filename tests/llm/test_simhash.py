"""Tests for SimHash fingerprints, BK-trees and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from timepoint.llm import queries, simhash
from timepoint.llm.bk_tree import BKTree
from timepoint.llm.simhash import drop_near_duplicates, find_simhash_components


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_components_reference(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids[node := frontier.pop()] = root
            neighbours = [
                key
                for key in fingerprints.keys() - component_ids
                if (fingerprints[key] ^ fingerprints[node]).bit_count() <= radius
            ]
            component_ids.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return component_ids


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng, values = random.Random(1), {0, -1}
    while len(values) < count:
        values.add(
            rng.choice(sorted(values)) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(12)
        )
    return sorted(values)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(400)
    query_values = [value ^ 4 for value in values]
    matches = BKTree.build(np.array(values)).search(np.array(query_values), radius)
    assert sorted(
        pair
        for query_indices, node_indices in matches
        for pair in zip(query_indices, node_indices)
    ) == [
        (query_index, node_index)
        for query_index, query_value in enumerate(query_values)
        for node_index, node_value in enumerate(values)
        if ((query_value ^ node_value) % 2**64).bit_count() <= radius
    ]


def test_splitting_oversized_blocks_keeps_neighbours_colocated(spark):
    values = generate_clustered_fingerprints(300)
    shards = simhash._shards(
        table(spark, [(value,) for value in values], "fingerprint bigint"), 2, 12
    ).collect()
    assert max(len(shard.fingerprints) for shard in shards) <= 5 * 12
    colocated_pairs = {
        (a, b)
        for shard in shards
        for a in shard.fingerprints
        for b in shard.fingerprints
    }
    assert all(
        (a, b) in colocated_pairs
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= 2
    )


@pytest.mark.parametrize("tree_size", [2048, 16])
def test_components_match_reference_for_duplicates_chains_and_edge_cases(
    spark, tree_size
):
    rng = random.Random(1)
    words = generate_text(rng, 400).split()
    mutated_texts = []
    for _ in range(120):
        words[rng.randrange(400)] = generate_text(rng, 1)
        mutated_texts.append(" ".join(words))
    texts = [
        *mutated_texts[::-1],
        *EDGE_CASE_TEXTS,
        *["The Same text", "the same\nTEXT"] * 20,
        generate_text(rng, 300_000),
    ]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    result = collect_by_id(
        find_simhash_components(
            with_conflicting_columns(documents(spark, texts)), tree_size=tree_size
        )
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in result.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in result.items()
    } == find_components_reference(fingerprints, 2)


def test_drop_near_duplicates_keeps_lowest_doc_id_with_all_columns(spark):
    df = table(
        spark,
        [(2, "a b c"), (1, "A b c"), (1, "A b c"), (3, "x"), (None, "y")],
        "doc_id bigint, text string",
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(df))
    assert sorted(
        (row.doc_id, row.component_id) for row in deduplicated_df.collect()
    ) == [(1, "extra"), (3, "extra")]
    assert find_simhash_components(documents(spark, [])).isEmpty()


def test_simhash_near_duplicates_match_reference_on_sample_corpus(spark, medium):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in read_sample_rows(medium.folder, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(find_components_reference(fingerprints, 2).items())
    ]
    assert (
        sorted(
            map(tuple, queries.simhash_near_duplicates(spark, medium.folder).collect())
        )
        == expected
    )

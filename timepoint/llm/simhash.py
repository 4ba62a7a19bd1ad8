"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Only distinct fingerprints are searched, so any number of exact duplicates costs one entry. By the pigeonhole
principle, two fingerprints within the Hamming radius match on at least one of radius + 1 bit blocks. Each fingerprint
is therefore indexed once per block, sharded by the block's value, and only queried against its own shards' trees.
A block value shared by too many fingerprints is split recursively on the remaining bits, so every tree fits in a task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from timepoint.llm.bk_tree import FINGERPRINT_BITS, BKTree
from timepoint.llm.corpus import get_document_texts, deduplicate_by_doc_id, stored
from timepoint.llm.words import ascii_lower, shingle_hashes, split_words
from timepoint.operators.graphs import connected_components, label_components
from timepoint.operators.joins import join_lookup

TREE_SIZE = 2048

_HASH_BATCH_SIZE = 2**18


def simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the `fingerprint` of each `doc_id`: the bits set in over half of its shingle hashes, counting duplicates.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words forms a single shingle.
    Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_id, hashes in (batch.columns for batch in batches):
            fingerprints = _majority_bits(
                hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy()
            )
            yield pa.record_batch({"doc_id": doc_id, "fingerprint": fingerprints})

    hashes = shingle_hashes(split_words(ascii_lower(col("text"))), shingle_words)
    shingled = get_document_texts(docs).select("doc_id", hashes.alias("hashes"))
    return shingled.mapInArrow(
        compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest id in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance `radius`. Texts without words all
    have fingerprint 0 and are linked like any others. Other columns are ignored, and null and duplicate ids are
    handled by `deduplicate_by_doc_id`. `tree_size` affects the execution plan but never the result.
    Texts are never truncated, and empty input gives an empty result.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS // 2 - 1}.")
    fingerprints = stored(simhashes(docs, shingle_words), "simhashes")
    aggregations = [F.min("doc_id").alias("first"), count("*").alias("copies")]
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(*aggregations), "distinct"
    )

    edges = _find_near_duplicate_edges(
        _shards(distinct.select("fingerprint"), radius, tree_size), radius
    )
    roots = connected_components(edges, []).toDF("fingerprint", "root")
    duplicates = stored(
        distinct.join(roots, "fingerprint", "left").filter(
            "root IS NOT NULL OR copies > 1"
        ),
        "linked",
    )
    members = duplicates.select(
        "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
    )
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    component_lookup = join_lookup(members, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_simhash_components`, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_simhash_components(docs, shingle_words, radius).filter(
        col("doc_id") != col("component_id")
    )
    return join_lookup(docs, duplicates.select("doc_id"), ["doc_id"], "left_anti")


def _majority_bits(hashes: np.ndarray, hash_counts: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros((len(hash_counts), FINGERPRINT_BITS), np.int64)
    ends = np.cumsum(hash_counts)
    for row, (start, end) in enumerate(
        zip((ends - hash_counts).tolist(), ends.tolist())
    ):
        for batch_start in range(start, end, _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[batch_start : min(end, batch_start + _HASH_BATCH_SIZE)].view(
                    np.uint8
                )
            )
            bit_counts[row] += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.int32
            )
    return (
        np.packbits(2 * bit_counts > hash_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _shards(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Group `fingerprints` by `shard`, such that any two within the Hamming radius share at least one shard."""
    entries, masks, leaf_entries = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        {0},
        [],
    )
    while masks:
        refinements = [
            (mask, child, _count_free_bits(child) > radius)
            for mask in masks
            for child in _refine_mask(mask, radius)
        ]
        columns = dict(
            zip(("mask", "finer", "divisible"), map(list, zip(*refinements)))
        )
        mask_lookup = fingerprints.sparkSession.createDataFrame(pa.table(columns))
        entries = join_lookup(entries, mask_lookup, ["mask"]).select(
            "fingerprint",
            "divisible",
            col("finer").alias("mask"),
            expr("fingerprint & finer").alias("block"),
        )
        block_sizes = entries.filter("divisible").groupBy("mask", "block").count()
        oversized_blocks = stored(
            block_sizes.filter(col("count") > tree_size).drop("count"), "crowded"
        )
        leaf_entries.append(
            join_lookup(entries, oversized_blocks, ["mask", "block"], "left_anti")
        )
        if masks := {
            row.mask for row in oversized_blocks.select("mask").distinct().collect()
        }:
            entries_to_split = join_lookup(
                entries, oversized_blocks, ["mask", "block"], "left_semi"
            )
            entries = stored(
                entries_to_split.select("fingerprint", "mask").distinct(), "entries"
            )

    entries = reduce(DataFrame.unionByName, leaf_entries)
    shard = pmod(
        xxhash64("mask", "block"), lit(max(1, math.ceil(entries.count() / tree_size)))
    )
    by_shard = (
        entries.select(shard.alias("shard"), "fingerprint")
        .repartition("shard")
        .groupBy("shard")
    )
    return stored(
        by_shard.agg(sort_array(collect_set("fingerprint")).alias("fingerprints")),
        "shards",
    )


def _count_free_bits(mask: int) -> int:
    return FINGERPRINT_BITS - (mask % 2**FINGERPRINT_BITS).bit_count()


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return radius + 1 child masks as signed 64-bit integers, each adding one block of the mask's unset bits."""
    free_bits = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _find_near_duplicate_edges(shards: DataFrame, radius: int) -> DataFrame:
    """Return edges spanning each shard's connected components, where fingerprints within the radius are adjacent.

    BK-trees are built on the executors and broadcast if their measured size allows; otherwise they are joined by
    shard. Each search emits only a spanning forest, so a dense cluster never produces all of its pairs.
    """

    @arrow_udf("array<int>")
    def build_trees(shards: pa.Array) -> pa.Array:
        return pa.array(
            [BKTree.build(shard.values.to_numpy()).parents for shard in shards],
            pa.list_(pa.int32()),
        )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["fingerprints"], batch["nodes"], batch["parents"]):
                queries, nodes, parents = (field.values.to_numpy() for field in row)
                yield _build_spanning_forest(BKTree(nodes, parents), queries, radius)

    trees = shards.select(
        "shard",
        col("fingerprints").alias("nodes"),
        build_trees("fingerprints").alias("parents"),
    )
    shards_with_trees = join_lookup(shards, stored(trees, "trees"), ["shard"])
    return shards_with_trees.mapInArrow(search_trees, "origin bigint, target bigint")


def _build_spanning_forest(
    tree: BKTree, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    query_nodes = np.searchsorted(tree.values, queries)
    roots = np.arange(len(tree.values))
    for query_indices, match_nodes in tree.search(queries, radius):
        if not np.array_equal(
            query_roots := roots[query_nodes[query_indices]],
            match_roots := roots[match_nodes],
        ):
            roots = label_components(len(roots), query_roots, match_roots)[roots]
    non_root_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "origin": tree.values[non_root_nodes],
            "target": tree.values[roots[non_root_nodes]],
        }
    )

"""Connected components and shortest paths over many graphs of any size.

Edges are partitioned into shards that each fit in one task. Each task solves its shard locally, and Spark merges
the results and iterates until convergence. A graph that fits in one shard takes a single iteration, whereas
edge-by-edge propagation would need a shuffle for every stop along the longest route.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from timepoint.operators.joins import join_lookup
from timepoint.session import materialize, scratch_folder

MAX_EDGES_PER_SHARD = 500_000

_ANY_TIME = -1


def connected_components(
    edges: DataFrame,
    keys: Sequence[str],
    regions: Sequence[str] = (),
    shard_edges: int = MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Label each `node` of the undirected edges (`origin`, `target`) with the `root` of its connected component.

    Each value of `keys` identifies a separate graph. `regions` lists columns that co-locate nearby edges, so
    that the first iteration resolves most of the graph.
    """
    keys = list(keys)
    edges = materialize(edges)
    group_keys = [*keys, *regions]
    levels = []
    while True:
        shard_counts = _shard_counts(edges, group_keys, shard_edges)
        sharded = _assign_shards(
            edges, group_keys, shard_counts, hash_fraction("origin")
        )
        local_roots = _local_components(
            sharded, keys, group_keys, edges.count(), seed=len(levels)
        )
        if shard_counts is None and group_keys == keys:
            return _resolve_roots([*levels, local_roots], keys)
        # A node that appears in several shards has a root in each. Linking those roots gives the next, smaller graph.
        min_root = F.min("root").over(Window.partitionBy(*keys, "node"))
        root_edges = materialize(
            local_roots.select(
                *keys, "node", col("root").alias("origin"), min_root.alias("target")
            )
        )
        levels.append(
            root_edges.select(*keys, "node", col("target").alias("root")).distinct()
        )
        edges = materialize(
            root_edges.where(col("origin") != col("target")).drop("node").distinct()
        )
        if edges.isEmpty():
            return _resolve_roots(levels, keys)
        group_keys = keys


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    position: Column | None = None,
    shard_edges: int = MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Return each `node` reachable from `sources` (`node`, `cost`) with its minimum `cost`, then fewest `hops`.

    Edges are directed from `origin` to `target` and have a non-negative `duration`. If `leaves_at` is not
    null, costs are times measured from 0, and the edge can only be taken by waiting for that departure time.
    `position`, from 0 to 1, determines shard assignment when a graph needs several shards. Paths that cross
    fewer shards converge in fewer iterations.
    """
    keys = list(keys)
    edges = materialize(edges)
    frontier = sources.select(
        *keys, "node", col("cost").cast("bigint"), lit(0).cast("bigint").alias("hops")
    )
    edge_count = edges.count()
    shard_counts = _shard_counts(edges, keys, shard_edges)
    if shard_counts is None:
        return _local_paths(frontier, edges, keys, keys, edge_count)

    edges = _assign_shards(
        edges,
        keys,
        shard_counts,
        hash_fraction("origin") if position is None else position,
    )
    multi_shard_edges = materialize(edges.where(col("_shards") > 1))
    best_costs = frontier
    while True:
        replicated_frontier = join_lookup(
            frontier, shard_counts, keys, "left"
        ).withColumn(
            "_shard", explode(sequence(lit(0), coalesce("_shards", lit(1)) - 1))
        )
        candidates = _local_paths(
            replicated_frontier, edges, keys, [*keys, "_shard"], edge_count
        )
        merged = materialize(
            candidates.withColumn("is_new", lit(True))
            .unionByName(best_costs.withColumn("is_new", lit(False)))
            .groupBy(*keys, "node")
            .agg(F.min(struct("cost", "hops", "is_new")).alias("least"))
            .select(*keys, "node", "least.*")
        )
        best_costs = merged.drop("is_new")
        edges = multi_shard_edges
        frontier = join_lookup(
            merged.where("is_new").drop("is_new"), shard_counts, keys, "left_semi"
        )
        if frontier.isEmpty():
            return best_costs


def earliest_paths(
    edges: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    shard_edges: int = MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Return each reachable `node` with its earliest arrival time as `cost`.

    Like `shortest_paths`, but every edge must have a `leaves_at`. Departure times never decrease along a path, so
    edges are sharded in time order and each shard is solved exactly once. Shards are balanced by edge count, even
    at peak hours. Edges departing in the same second share a shard, so that zero-duration edges can be chained.
    """
    keys, spark = list(keys), edges.sparkSession
    edges = materialize(edges)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("leaves_at")
    ) - col("count")
    departure_shards = (
        edges.groupBy(*keys, "leaves_at")
        .count()
        .withColumn("_shard", floor(preceding_count / shard_edges))
    )
    shard_sizes = dict(departure_shards.groupBy("_shard").sum("count").collect())
    best_costs = sources.select(
        *keys, "node", col("cost").cast("bigint"), lit(0).cast("bigint").alias("hops")
    )
    if len(shard_sizes) <= 1:
        return _local_paths(
            best_costs, edges, keys, keys, sum(shard_sizes.values())
        ).drop("hops")
    shard_dir = scratch_folder(spark, "shards")
    edges.join(departure_shards.drop("count"), [*keys, "leaves_at"]).write.partitionBy(
        "_shard"
    ).parquet(shard_dir)
    for shard, size in sorted(shard_sizes.items()):
        best_costs = materialize(
            _local_paths(
                best_costs,
                spark.read.parquet(f"{shard_dir}/_shard={shard}"),
                keys,
                keys,
                size,
            )
        )
    return best_costs.drop("hops")


def hash_fraction(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(column), lit(2**30)) / 2**30


def _shard_counts(
    edges: DataFrame, group_keys: Sequence[str], shard_edges: int
) -> DataFrame | None:
    """Return the shard count of each group that needs multiple shards, or None if every group fits in one."""
    num_shards = ceil(count("*") / shard_edges).cast("int").alias("_shards")
    counts = edges.groupBy(*group_keys).agg(num_shards).where(col("_shards") > 1)
    return None if counts.isEmpty() else materialize(counts)


def _assign_shards(
    edges: DataFrame,
    group_keys: Sequence[str],
    shard_counts: DataFrame | None,
    position: Column,
) -> DataFrame:
    if shard_counts is None:
        edges_with_counts = edges.withColumn("_shards", lit(1))
    elif group_keys:
        edges_with_counts = join_lookup(edges, shard_counts, group_keys, "left").fillna(
            {"_shards": 1}
        )
    else:
        edges_with_counts = edges.withColumn("_shards", shard_counts.scalar())
    shard = least(floor(position * col("_shards")), col("_shards") - 1)
    return edges_with_counts.withColumn("_shard", shard.cast("int"))


def _local_components(
    sharded: DataFrame, keys: list[str], group_keys: list[str], size: int, seed: int
) -> DataFrame:
    def solve_shard(edges: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.unique(np.concatenate([edges["origin"], edges["target"]]))
        # Pick roots in a new pseudo-random order each iteration; in ID order, a chain would shrink one node at a time.
        nodes = pd.Index(
            nodes[
                np.argsort(
                    pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
                )
            ]
        )
        roots = label_components(
            len(nodes),
            nodes.get_indexer(edges["origin"]),
            nodes.get_indexer(edges["target"]),
        )
        return pd.DataFrame(
            {
                **{key: edges[key].iat[0] for key in keys},
                "node": nodes,
                "root": nodes[roots],
            }
        )

    schema = sharded.select(
        *keys, col("origin").alias("node"), col("origin").alias("root")
    ).schema
    return _group_by_shard(sharded, [*group_keys, "_shard"], size).applyInPandas(
        solve_shard, schema
    )


def _resolve_roots(levels: list[DataFrame], keys: list[str]) -> DataFrame:
    """Resolve each node's final root through the later levels, in which earlier roots appear as nodes."""
    if len(levels) == 1:
        return levels[0]
    final_roots = materialize(_resolve_roots(levels[1:], keys)).toDF(
        *keys, "root", "top"
    )
    merged = levels[0].join(final_roots, [*keys, "root"], "left")
    return merged.select(*keys, "node", coalesce("top", "root").alias("root"))


def label_components(size: int, origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its component, using tree hooking and pointer jumping."""
    roots = np.arange(size)
    while not np.array_equal(
        origin_roots := roots[origins], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(origin_roots, target_roots),
            np.minimum(origin_roots, target_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _local_paths(
    frontier: DataFrame,
    edges: DataFrame,
    keys: list[str],
    group_keys: list[str],
    size: int,
) -> DataFrame:
    def solve_shard(
        key_values: tuple, sources: pd.DataFrame, shard: pd.DataFrame
    ) -> pd.DataFrame:
        reached = [
            (*key_values[: len(keys)], node, *label)
            for node, label in _dijkstra(sources, shard).items()
        ]
        return pd.DataFrame(reached, columns=[*keys, "node", "cost", "hops"])

    # Alias the keys to get new expression IDs, since both sides of the cogroup may derive from the same table.
    sources = frontier.select(
        *[col(name).alias(name) for name in group_keys], "node", "cost", "hops"
    )
    shards = edges.select(
        *group_keys, "origin", "target", "duration", "leaves_at"
    ).fillna({"leaves_at": _ANY_TIME})
    schema = sources.drop("_shard").schema
    return (
        _group_by_shard(sources, group_keys, size)
        .cogroup(_group_by_shard(shards, group_keys, size))
        .applyInPandas(solve_shard, schema)
    )


def _group_by_shard(
    df: DataFrame, group_keys: Sequence[str], edge_count: int
) -> GroupedData:
    """Group rows using one partition per full shard of edges, and at least one per core.

    Solving a shard is far more expensive than Spark estimates, so the partition count is set explicitly.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        edge_count // MAX_EDGES_PER_SHARD,
    )
    return df.repartition(num_partitions, *group_keys).groupBy(*group_keys)


def _dijkstra(
    sources: pd.DataFrame, edges: pd.DataFrame
) -> dict[object, tuple[int, int]]:
    adjacency = defaultdict(list)
    for origin, *edge in zip(
        edges["origin"], edges["target"], edges["duration"], edges["leaves_at"]
    ):
        adjacency[origin].append(edge)
    queue = sorted(zip(sources["cost"], sources["hops"], sources["node"]))
    settled = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node in settled:
            continue
        settled[node] = (cost, hops)
        for target, duration, leaves_at in adjacency[node]:
            departure = cost if leaves_at == _ANY_TIME else leaves_at
            if departure >= cost and target not in settled:
                heapq.heappush(queue, (departure + duration, hops + 1, target))
    return settled

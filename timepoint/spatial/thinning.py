"""Polyline simplification of trip traces for map display."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, cos, lead, lit, radians, struct, when

from timepoint.functions.clock import epoch_to_timestamp
from timepoint.functions.geo import METRES_PER_DEGREE
from timepoint.operators.scan import group_aggregate, row_number, scan
from timepoint.schemas import RUN_KEY, RUN_SORT_KEY
from timepoint.session import materialize
from timepoint.spatial.movement import track_points

MAX_CHUNK_POINTS = 50_000

# Number of retained points on each side of a chunk boundary to recompute, as they may be artifacts of the split.
_MARGIN = 8
_ORIGIN_BATCH_SIZE = 64
_INITIAL_LOOKAHEAD = 32
_PAIR_BATCH_SIZE = 2**20


def simplify_traces(
    positions_df: DataFrame,
    tolerance_m: float = 25,
    max_chunk_points: int = MAX_CHUNK_POINTS,
) -> DataFrame:
    """Reduce each run to as few points as possible, with every dropped point within `tolerance_m` of the result.

    Runs longer than `max_chunk_points` are split into chunks (the `piece` column) and simplified in separate tasks.
    A second pass simplifies the original points around each chunk boundary together, spanning any nearly straight
    chunks, to remove boundary artifacts.
    """
    scan_aggs = {
        "place": row_number(),
        "trace_points": group_aggregate(F.sum, lit(1)),
        "start": group_aggregate(F.min, struct("timestamp", "latitude")),
    }
    points_df = scan(
        track_points(positions_df, RUN_KEY), RUN_KEY, ["timestamp"], scan_aggs
    ).withColumns(
        {
            "x": METRES_PER_DEGREE * col("longitude") * cos(radians("start.latitude")),
            "y": METRES_PER_DEGREE * col("latitude"),
            "piece": ceil(col("place") / max_chunk_points),
            "is_open": col("trace_points") > max_chunk_points,
        }
    )
    simplified_df = materialize(
        _simplify_points(points_df.drop("start", "place"), tolerance_m)
    )
    if not (boundary_points_df := simplified_df.filter("is_open")).isEmpty():
        simplified_df = simplified_df.filter("NOT is_open").unionByName(
            _simplify_points(_merge_chunk_boundaries(boundary_points_df), tolerance_m)
        )
    return simplified_df.select(
        *RUN_KEY,
        epoch_to_timestamp("timestamp").alias("event_timestamp"),
        "latitude",
        "longitude",
        "trace_points",
    )


def _simplify_points(points_df: DataFrame, tolerance_m: float) -> DataFrame:
    is_chunk_end = (
        lead("timestamp")
        .over(Window.partitionBy(*RUN_SORT_KEY, "piece").orderBy("timestamp"))
        .isNull()
    )
    output_schema = points_df.withColumn("is_tail", col("is_open")).schema
    return points_df.withColumn("ends_piece", is_chunk_end).mapInArrow(
        partial(_simplify_chunks, tolerance_m), output_schema
    )


def _merge_chunk_boundaries(boundary_points_df: DataFrame) -> DataFrame:
    """Form a new chunk from each chunk's tail and the pending (`is_open`) points up to the next finalized point."""
    preceding_window = (
        Window.partitionBy(*RUN_KEY)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks_df = boundary_points_df.groupBy(*RUN_KEY, "piece").agg(
        F.max(when(col("is_tail"), col("piece"))).alias("tail")
    )
    joined_df = boundary_points_df.join(
        chunks_df.withColumn("tail", F.max("tail").over(preceding_window)),
        [*RUN_KEY, "piece"],
    )
    chunk_id = when(col("is_tail"), col("piece")).otherwise(col("tail"))
    return joined_df.withColumns({"piece": chunk_id, "is_open": lit(False)}).drop(
        "tail", "is_tail"
    )


def _simplify_chunks(
    tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify consecutive chunks, buffering an incomplete chunk until the next batch.

    Chunks flagged `is_open` retain all points in their boundary margins for the second pass.
    """
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        x, y, is_chunk_end, is_pending = (
            table[name].to_numpy().copy()
            for name in ("x", "y", "ends_piece", "is_open")
        )
        points = x + 1j * y
        chunk_bounds = [0, *np.flatnonzero(is_chunk_end) + 1]
        keep_mask, is_tail = np.zeros((2, len(table)), dtype=bool)
        for start, end in pairwise(chunk_bounds):
            keep_indices = start + np.array(
                simplify_polyline(points[start:end], tolerance_m)
            )
            if is_pending[start] and len(keep_indices) > 2 * _MARGIN:
                (
                    is_pending[keep_indices[_MARGIN - 1] + 1 : keep_indices[-_MARGIN]],
                    is_tail[keep_indices[-_MARGIN] : end],
                ) = (False, True)
            keep_mask[start:end] = is_pending[start:end]
            keep_mask[keep_indices] = True
        flagged_table = table.set_column(
            table.schema.get_field_index("is_open"), "is_open", [is_pending]
        )
        yield from flagged_table.drop_columns("ends_piece").append_column(
            "is_tail", [is_tail]
        ).filter(keep_mask).to_batches()
        buffered_batches = table.slice(chunk_bounds[-1]).to_batches()


def simplify_polyline(points: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices of the fewest points that approximate a polyline within `tolerance`.

    Points are given as complex numbers. The breadth-first search over shortcuts tries the farthest points first and
    stops on reaching the last one, so a straight line takes a single sweep regardless of its length.
    """
    tolerance -= 1e-6
    predecessors = np.append(0, np.full(len(points) - 1, -1))
    frontier = [0]
    while predecessors[-1] < 0:
        next_frontier = []
        for origin, target, is_known_valid in _find_shortcuts(
            points, np.array(frontier), tolerance, predecessors
        ):
            if predecessors[target] < 0 and (
                is_known_valid
                or _max_deviation(points[origin : target + 1]) <= tolerance
            ):
                predecessors[target] = origin
                next_frontier.append(target)
                if target == len(points) - 1:
                    break
        frontier = sorted(next_frontier, reverse=True)
    path = [len(points) - 1]
    while path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_shortcuts(
    points: np.ndarray, frontier: np.ndarray, tolerance: float, predecessors: np.ndarray
) -> Iterator[tuple]:
    """Yield candidate shortcuts from the frontier to unvisited points as (origin, target, is_known_valid).

    A candidate's ray passes within `tolerance` of every intermediate point. Each such point narrows the wedge of
    feasible directions (Chan and Chin, 1996), and a sweep ends when the wedge is empty. A candidate is known to be
    valid if no intermediate point is farther from the origin than the target.
    """
    pending_sweeps = [
        (frontier[i : i + _ORIGIN_BATCH_SIZE], _INITIAL_LOOKAHEAD)
        for i in range(0, len(frontier), _ORIGIN_BATCH_SIZE)
    ]
    while pending_sweeps:
        origins, lookahead = pending_sweeps.pop(0)
        targets = np.minimum(
            origins[:, None] + np.arange(1, lookahead + 1), len(points) - 1
        )
        offsets = points[targets] - points[origins, None]
        distances = np.abs(offsets)
        exceeds_tolerance = distances > tolerance
        angles = np.angle(
            offsets
            * offsets[
                np.arange(len(origins)), exceeds_tolerance.argmax(axis=1), None
            ].conj()
        )
        half_angles = np.where(
            exceeds_tolerance,
            np.arcsin(tolerance / np.maximum(distances, tolerance)),
            np.inf,
        )
        min_angles = np.maximum.accumulate(angles - half_angles, axis=1)
        max_angles = np.minimum.accumulate(angles + half_angles, axis=1)
        is_unfinished = (min_angles[:, -1] <= max_angles[:, -1]) & (
            targets[:, -1] < len(points) - 1
        )
        overshoot = np.maximum.accumulate(distances, axis=1) - distances
        is_candidate = (
            (min_angles <= angles) & (angles <= max_angles) & (overshoot <= tolerance)
        )
        is_known_valid = np.isinf(max_angles) | (overshoot == 0)
        rows, reversed_cols = np.nonzero(
            (is_candidate & ~is_unfinished[:, None] & (predecessors[targets] < 0))[
                :, ::-1
            ]
        )
        yield from zip(
            origins[rows].tolist(),
            targets[rows, ~reversed_cols].tolist(),
            is_known_valid[rows, ~reversed_cols].tolist(),
        )
        remaining_origins, batch_size = origins[is_unfinished], max(
            1, _PAIR_BATCH_SIZE // (4 * lookahead)
        )
        pending_sweeps[:0] = [
            (remaining_origins[i : i + batch_size], 4 * lookahead)
            for i in range(0, len(remaining_origins), batch_size)
        ]


def _max_deviation(points: np.ndarray) -> float:
    """Return the maximum distance from any point to the segment joining the first and last points."""
    offsets = points - points[0]
    chord = points[-1] - points[0]
    fractions = np.clip((offsets / chord).real, 0, 1) if chord else 0
    return np.abs(offsets - fractions * chord).max()

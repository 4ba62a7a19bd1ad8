"""Reconstruct the shape of each route and direction from noisy GPS traces.

The initial shape is a representative trace, extended at each end by the trace that continues farthest beyond it.
Each iteration projects all points onto the current shape, which aligns them regardless of speed, and averages
those at the same distance along it to produce the next shape. This is the principal curve iteration of Hastie and
Stuetzle (1989).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    radians,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from timepoint.functions.filters import all_not_null
from timepoint.functions.geo import METRES_PER_DEGREE, distance_m, offset_from_segment
from timepoint.operators.copies import deduplicate_by_key
from timepoint.operators.joins import join_lookup
from timepoint.session import materialize
from timepoint.spatial.movement import (
    MAX_LEG_S,
    MAX_SPEED_MPS,
    leg_speed,
    track_points,
    with_neighbours,
)

ROUTE_DIRECTION_KEY = ("feed_base64", "route_id", "direction_id")
_TRACE_KEY = (*ROUTE_DIRECTION_KEY, "trace")

# Shape points are about SPACING_M apart. Reports beyond CORRIDOR_M are treated as detours or branches.
SPACING_M = 60
CORRIDOR_M = 200

# A leg is a time gap or GPS jump only if its duration or speed also exceeds this multiple of the route direction's median.
_OUTLIER_FACTOR = 4
_BIN_DEGREES = 0.0002
# Spatial index cell sizes. Each segment uses the finest grid in which it spans only a few cells.
_INDEX_DEGREES = (0.004, 0.064, 1.024, 16.384)
# Distance from the current shape at which a point's weight is halved.
_HALF_WEIGHT_M = 40
# Penalty for an opposite heading, which separates outbound and return passes along the same street.
_WRONG_WAY_M = 60
# Sentinel for a null direction_id in join keys.
_NO_DIRECTION = -(2**63)
_ENDPOINT_AGGS = {"first": min_by, "last": max_by}


def build_route_shapes(positions_df: DataFrame, num_iterations: int = 2) -> DataFrame:
    """Return sequenced shape points per route and direction, with cumulative distance and report count.

    Every route with a valid position gets a shape. Positions with a null direction form a separate shape.
    """
    points_df = materialize(_remove_spikes(positions_df))
    bins_df = materialize(_aggregate_by_bin(points_df))
    shape_df = _add_cumulative_distance(
        _extend_shape_ends(
            materialize(_select_representative_traces(points_df)), points_df, bins_df
        )
    )
    for _ in range(num_iterations):
        shape_df = _add_cumulative_distance(_average_along_shape(bins_df, shape_df))
    return shape_df.withColumn(
        "direction_id", nullif("direction_id", lit(_NO_DIRECTION))
    ).select(
        *ROUTE_DIRECTION_KEY,
        "shape_pt_sequence",
        col("latitude").alias("shape_pt_lat"),
        col("longitude").alias("shape_pt_lon"),
        "shape_dist_traveled",
        "report_count",
    )


def _remove_spikes(positions_df: DataFrame) -> DataFrame:
    """Drop isolated GPS spikes and add each point's displacement from the previous one (null after a gap or jump)."""
    trace_id = xxhash64("start_date", "trip_id", "vehicle_id")
    keyed_df = positions_df.withColumns(
        {
            "trace": trace_id,
            "direction_id": coalesce("direction_id", lit(_NO_DIRECTION)),
        }
    )
    points_df = materialize(
        with_neighbours(
            track_points(keyed_df, _TRACE_KEY), ["previous", "next"], _TRACE_KEY
        )
    )
    thresholds_df = points_df.groupBy(*ROUTE_DIRECTION_KEY).agg(
        greatest(
            _OUTLIER_FACTOR * percentile_approx(col("previous_s") * 1.0, 0.5),
            lit(MAX_LEG_S),
        ).alias("longest_s"),
        greatest(
            _OUTLIER_FACTOR * percentile_approx(leg_speed("previous"), 0.5),
            lit(MAX_SPEED_MPS),
        ).alias("fastest"),
    )
    is_valid_leg = (col("previous_s") <= col("longest_s")) & (
        leg_speed("previous") <= col("fastest")
    )
    displacement_cols = {
        "step_m": col("previous_m"),
        "north": col("latitude") - col("previous_latitude"),
        "east": col("longitude") - col("previous_longitude"),
    }
    return (
        join_lookup(points_df, thresholds_df, ROUTE_DIRECTION_KEY)
        .filter(
            coalesce(
                least(leg_speed("previous"), leg_speed("next")) <= col("fastest"),
                lit(True),
            )
        )
        .withColumns(
            {name: when(is_valid_leg, expr) for name, expr in displacement_cols.items()}
        )
        .select(
            *_TRACE_KEY,
            col("timestamp").alias("position"),
            "latitude",
            "longitude",
            *displacement_cols,
            _spatial_bin().alias("spot"),
        )
    )


def _spatial_bin() -> Column:
    """Hash a point's grid cell and heading quadrant into a bin ID."""
    cell_indices = [
        floor(col(name) / _BIN_DEGREES) for name in ("latitude", "longitude")
    ]
    return xxhash64(*cell_indices, col("north") > 0, col("east") > 0)


def _aggregate_by_bin(points_df: DataFrame) -> DataFrame:
    """Aggregate points by spatial bin, so refinement cost scales with the area covered rather than with history."""
    avg_cols = ["latitude", "longitude", "north", "east"]
    return points_df.groupBy(*ROUTE_DIRECTION_KEY, "spot").agg(
        *[avg(name).alias(name) for name in avg_cols], count("*").alias("report_count")
    )


def _select_representative_traces(points_df: DataFrame) -> DataFrame:
    """Select one fairly long, densely sampled trace per route and direction, keeping its first point in each bin."""
    trace_stats_df = materialize(
        points_df.groupBy(*ROUTE_DIRECTION_KEY, "trace").agg(
            F.sum("step_m").alias("length"), F.max("step_m").alias("longest_step")
        )
    )
    target_lengths_df = trace_stats_df.groupBy(*ROUTE_DIRECTION_KEY).agg(
        percentile_approx("length", 0.75).alias("full_length")
    )
    cost = F.abs(col("length") - col("full_length")) + col("longest_step")
    best_trace = F.min(struct(cost.isNull(), cost, "trace"))["trace"].alias("trace")
    selected_traces_df = materialize(
        join_lookup(trace_stats_df, target_lengths_df, ROUTE_DIRECTION_KEY)
        .groupBy(*ROUTE_DIRECTION_KEY)
        .agg(best_trace)
    )
    first_points_df = deduplicate_by_key(
        join_lookup(points_df, selected_traces_df, _TRACE_KEY),
        [*ROUTE_DIRECTION_KEY, "spot"],
        ["position"],
    )
    return first_points_df.select(
        *ROUTE_DIRECTION_KEY, "position", "latitude", "longitude"
    )


def _extend_shape_ends(
    shape_df: DataFrame, points_df: DataFrame, bins_df: DataFrame
) -> DataFrame:
    """Extend each end of the shape with the longest continuation among the traces that pass that endpoint."""
    endpoints_df = shape_df.groupBy(*ROUTE_DIRECTION_KEY).agg(
        *[
            agg_fn(struct("latitude", "longitude"), "position").alias(endpoint)
            for endpoint, agg_fn in _ENDPOINT_AGGS.items()
        ]
    )
    leg_start_cols = {
        "from_lat": col("latitude") - zeroifnull("north"),
        "from_lon": col("longitude") - zeroifnull("east"),
    }

    def position_if_near(endpoint: str) -> Column:
        _, offset = offset_from_segment(
            *leg_start_cols,
            "latitude",
            "longitude",
            (f"{endpoint}.latitude", f"{endpoint}.longitude"),
        )
        return when(offset <= CORRIDOR_M, col("position"))

    trace_bounds_df = (
        join_lookup(
            points_df.withColumns(leg_start_cols), endpoints_df, ROUTE_DIRECTION_KEY
        )
        .groupBy(*_TRACE_KEY)
        .agg(
            F.min(position_if_near("first")).alias("enters_at"),
            F.max(position_if_near("last")).alias("leaves_at"),
        )
    )
    side = when(col("position") < col("enters_at"), -1).when(
        col("position") >= col("leaves_at"), 1
    )
    unmatched_bins_df = bins_df.join(
        _snap_to_shape(bins_df, _add_cumulative_distance(shape_df)),
        [*ROUTE_DIRECTION_KEY, "spot"],
        "left_anti",
    ).select(*ROUTE_DIRECTION_KEY, "spot")
    unmatched_points_df = join_lookup(
        points_df,
        materialize(unmatched_bins_df),
        [*ROUTE_DIRECTION_KEY, "spot"],
        "left_semi",
    ).join(trace_bounds_df, list(_TRACE_KEY))
    candidate_points_df = materialize(
        unmatched_points_df.withColumn("side", side).filter(all_not_null("side"))
    )
    bin_counts_df = candidate_points_df.groupBy(*_TRACE_KEY, "side").agg(
        count_distinct("spot").alias("spots")
    )
    longest_extensions_df = deduplicate_by_key(
        bin_counts_df, [*ROUTE_DIRECTION_KEY, "side"], [desc("spots"), "trace"]
    )
    extension_points_df = deduplicate_by_key(
        candidate_points_df.join(longest_extensions_df, [*_TRACE_KEY, "side"]),
        [*ROUTE_DIRECTION_KEY, "spot"],
        ["position"],
    )
    vertices_df = shape_df.withColumn("side", lit(0)).unionByName(
        extension_points_df.select(*shape_df.columns, "side")
    )
    return vertices_df.withColumn("position", struct("side", "position")).drop("side")


def _add_cumulative_distance(vertices_df: DataFrame) -> DataFrame:
    """Add each vertex's predecessor, sequence number and cumulative distance, ordering each shape by `position`."""
    shape_window = Window.partitionBy(*ROUTE_DIRECTION_KEY).orderBy("position")
    segment_cols = {
        "from_lat": lag("latitude").over(shape_window),
        "from_lon": lag("longitude").over(shape_window),
        "shape_pt_sequence": row_number().over(shape_window).cast("bigint"),
    }
    return (
        vertices_df.withColumns(segment_cols)
        .withColumn(
            "length",
            coalesce(
                distance_m("from_lat", "from_lon", "latitude", "longitude"), lit(0.0)
            ),
        )
        .withColumn("shape_dist_traveled", F.sum("length").over(shape_window))
    )


def _snap_to_shape(bins_df: DataFrame, shape_df: DataFrame) -> DataFrame:
    """Snap each bin within the corridor to the nearest segment of its shape, returning the match in `fit`."""
    fraction, offset = offset_from_segment("from_lat", "from_lon", "to_lat", "to_lon")
    delta_lat = col("to_lat") - col("from_lat")
    delta_lon = col("to_lon") - col("from_lon")
    heading_dot_product = col("north") * delta_lat + col("east") * delta_lon
    distance_along = col("shape_dist_traveled") - (1 - fraction) * col("length")
    cell_cols = {
        "cell_lat": floor(col("latitude") / col("grid")),
        "cell_lon": floor(col("longitude") / col("grid")),
    }
    match_cost = col("offset") + when(heading_dot_product < 0, _WRONG_WAY_M).otherwise(
        0
    )
    return (
        bins_df.withColumn("grid", explode(lit(list(_INDEX_DEGREES))))
        .withColumns(cell_cols)
        .join(_index_segments(shape_df), [*ROUTE_DIRECTION_KEY, "grid", *cell_cols])
        .withColumns({"offset": offset, "along": distance_along})
        .filter(col("offset") <= CORRIDOR_M)
        .groupBy("spot", "latitude", "longitude", "report_count", *ROUTE_DIRECTION_KEY)
        .agg(F.min(struct(match_cost, "along", "offset")).alias("fit"))
    )


def _average_along_shape(bins_df: DataFrame, shape_df: DataFrame) -> DataFrame:
    """Compute new vertices as weighted averages of the bins, grouped by distance along the shape."""
    weight = col("report_count") / (1 + (col("fit.offset") / _HALF_WEIGHT_M) ** 2)
    position = (F.round(col("fit.along") / SPACING_M) * SPACING_M).alias("position")
    weighted_means = [
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name in ("latitude", "longitude")
    ]
    return (
        _snap_to_shape(bins_df, shape_df)
        .groupBy(*ROUTE_DIRECTION_KEY, position)
        .agg(*weighted_means, F.sum("report_count").alias("report_count"))
    )


def _index_segments(shape_df: DataFrame) -> DataFrame:
    """Index each segment, regardless of length, by every grid cell that its corridor's bounding box overlaps."""
    segments_df = shape_df.select(
        *ROUTE_DIRECTION_KEY,
        coalesce("from_lat", "latitude").alias("from_lat"),
        coalesce("from_lon", "longitude").alias("from_lon"),
        col("latitude").alias("to_lat"),
        col("longitude").alias("to_lon"),
        "length",
        "shape_dist_traveled",
    )
    extent = greatest(
        F.abs(col("to_lat") - col("from_lat")), F.abs(col("to_lon") - col("from_lon"))
    )
    candidate_sizes = [
        when(extent <= coarser_size, cell_size)
        for cell_size, coarser_size in zip(_INDEX_DEGREES, _INDEX_DEGREES[1:])
    ]
    segments_df = segments_df.withColumn(
        "grid", coalesce(*candidate_sizes, lit(_INDEX_DEGREES[-1]))
    )
    buffer_degrees = CORRIDOR_M / METRES_PER_DEGREE
    buffers_by_axis = {
        "lat": lit(buffer_degrees),
        "lon": buffer_degrees / greatest(cos(radians("to_lat")), lit(0.05)),
    }
    for axis, buffer in buffers_by_axis.items():
        low = least(f"from_{axis}", f"to_{axis}")
        high = greatest(f"from_{axis}", f"to_{axis}")
        cell_indices = sequence(
            floor((low - buffer) / col("grid")), floor((high + buffer) / col("grid"))
        )
        segments_df = segments_df.withColumn(f"cell_{axis}", explode(cell_indices))
    return segments_df

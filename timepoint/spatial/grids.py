"""Vehicle speeds and stationary hotspots, aggregated on latitude/longitude grids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    min_by,
    when,
)

from timepoint.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.functions.geo import has_fix
from timepoint.operators.graphs import connected_components
from timepoint.schemas import VEHICLE_KEY
from timepoint.session import materialize
from timepoint.spatial.movement import MAX_SPEED_MPS, track_points

# Cell ID = row * _ROW_STRIDE + column, which preserves (row, column) ordering.
_ROW_STRIDE = 2**32
# The cell itself and four of its eight neighbours; the other four are covered by symmetry.
_NEIGHBOR_OFFSETS = (0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
_TILE_CELLS = 1024


def build_speed_grid(positions_df: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Compute report, vehicle and stationary report counts and mean moving speed per cell and UTC hour of day."""
    speed = col("speed")
    utc_hour = (
        floor(col("timestamp") % SECONDS_PER_DAY / SECONDS_PER_HOUR)
        .cast("int")
        .alias("utc_hour")
    )
    return (
        track_points(
            positions_df.filter(speed.between(0, MAX_SPEED_MPS)), keep=["speed"]
        )
        .groupBy(*_cell(cells_per_degree), utc_hour)
        .agg(
            count("*").alias("report_count"),
            count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
            count_if(speed == 0).alias("standing_count"),
            avg(when(speed > 0, speed)).alias("avg_speed_mps"),
        )
    )


def find_stationary_hotspots(
    positions_df: DataFrame, cells_per_degree: int = 5000, min_reports: int = 3
) -> DataFrame:
    """Find clusters of adjacent cells that each have at least `min_reports` distinct stationary reports."""
    dense_cells_df = materialize(
        positions_df.filter(
            (col("speed") == 0)
            & all_not_null("vehicle_id")
            & all_positive("timestamp")
            & has_fix()
        )
        .groupBy(*_cell(cells_per_degree))
        .agg(count_distinct(*VEHICLE_KEY, "timestamp").alias("reports"))
        .filter(col("reports") >= min_reports)
        .withColumn("node", col("cell_y") * _ROW_STRIDE + col("cell_x"))
    )
    edges_df = dense_cells_df.select(
        floor(col("cell_y") / _TILE_CELLS).alias("tile_y"),
        floor(col("cell_x") / _TILE_CELLS).alias("tile_x"),
        col("node").alias("origin"),
        explode(array(*[col("node") + offset for offset in _NEIGHBOR_OFFSETS])).alias(
            "target"
        ),
    ).join(dense_cells_df.select(col("node").alias("target")), "target", "left_semi")
    return (
        dense_cells_df.join(
            connected_components(edges_df, [], regions=["tile_y", "tile_x"]), "node"
        )
        .groupBy("root")
        .agg(
            F.min("cell_y").alias("cell_y"),
            min_by("cell_x", "node").alias("cell_x"),
            count("*").alias("cell_count"),
            F.sum("reports").alias("report_count"),
            F.max("reports").alias("peak_reports"),
        )
        .drop("root")
    )


def _cell(cells_per_degree: int) -> tuple[Column, Column]:
    return (
        floor(col("latitude") * cells_per_degree).alias("cell_y"),
        floor(col("longitude") * cells_per_degree).alias("cell_x"),
    )

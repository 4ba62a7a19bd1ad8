"""Entry points for running the spatial analyses on an extract's tables."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.sources.extract import Extract
from timepoint.spatial import grids
from timepoint.spatial.shapes import build_route_shapes
from timepoint.spatial.thinning import simplify_traces


def speed_grid(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Aggregate vehicle speeds by grid cell and hour of day."""
    return grids.build_speed_grid(Extract(spark, extract_dir).positions)


def standing_hotspots(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Find hotspots where vehicles are stationary, such as stops, terminals and traffic signals."""
    return grids.find_stationary_hotspots(Extract(spark, extract_dir).positions)


def simplify_trip_traces(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Simplify each trip's trace to a polyline within 25 metres of the original."""
    return simplify_traces(Extract(spark, extract_dir).positions)


def infer_route_shapes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Infer the shape of each route and direction by averaging its traces."""
    return build_route_shapes(Extract(spark, extract_dir).positions)

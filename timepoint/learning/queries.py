"""Queries that train and apply the machine learning models on an extract's tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from timepoint.learning.alert_cause import predict_causes
from timepoint.learning.arrival_delay import predict_final_delays
from timepoint.learning.peer_groups import cluster_profiles, build_speed_profiles
from timepoint.learning.stop_load import predict_loads
from timepoint.sources.extract import Extract

TRAIN_BEFORE = dt.date(2026, 3, 11)


def learn_arrival_delay(
    spark: SparkSession, folder: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the final delay from the first published delay for each stop after the training period."""
    return predict_final_delays(Extract(spark, folder).trip_updates, train_before)


def learn_next_stop_load(
    spark: SparkSession, folder: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast vehicle occupancy at each stop after the training period."""
    return predict_loads(Extract(spark, folder).positions, train_before)


def learn_alert_cause(
    spark: SparkSession, folder: str, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the cause of each alert that is unlabelled or first seen after the training period."""
    return predict_causes(Extract(spark, folder).alerts, train_before)


def cluster_route_speed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster routes into four peer groups by their shares of stationary, slow, medium and fast reports."""
    return cluster_profiles(build_speed_profiles(Extract(spark, folder).positions))

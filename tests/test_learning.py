"""Tests for the ML models, covering prediction quality and target leakage."""

import itertools

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparing import assert_same_result, to_tuples
from tests.extracts import make_feed_row
from timepoint.functions.clock import midnight_epoch
from timepoint.learning.alert_cause import predict_causes
from timepoint.learning.arrival_delay import predict_final_delays
from timepoint.learning.peer_groups import SPEED_BANDS, cluster_profiles
from timepoint.learning.queries import TRAIN_BEFORE
from timepoint.learning.stop_load import predict_loads

TRAIN_CUTOFF_EPOCH = midnight_epoch(TRAIN_BEFORE)
NEW_RUN = {"feed": "new", "start_date": "20260312", "trip_id": "t"}


def error_ratio(df, prediction_col: str, baseline_col: str, label_col: str) -> float:
    def mean_absolute_error(col_name: str):
        return avg(F.abs(col(col_name) - col(label_col)))

    return df.agg(
        mean_absolute_error(prediction_col) / mean_absolute_error(baseline_col)
    ).first()[0]


def test_predictions_are_finite_on_edge_case_rows(awkward):
    delays = np.array(
        to_tuples(
            predict_final_delays(awkward.trip_updates, TRAIN_BEFORE).select(
                "predicted_delay"
            )
        )
    )
    loads = np.array(
        to_tuples(
            predict_loads(awkward.positions, TRAIN_BEFORE).select("predicted_load")
        )
    )
    assert delays.size and np.isfinite(delays).all()
    assert loads.size and np.isfinite(loads).all() and loads.min() >= 0


def test_delay_model_outperforms_published_delays_on_held_out_days(medium):
    predictions_df = predict_final_delays(medium.trip_updates, TRAIN_BEFORE)
    assert (
        error_ratio(predictions_df, "predicted_delay", "first_delay", "final_delay")
        < 0.6
    )


def test_delay_model_has_no_leakage_from_later_snapshots(small, extract_of):
    def predict(later_delay: int):
        snapshots = [(TRAIN_CUTOFF_EPOCH, 60), (TRAIN_CUTOFF_EPOCH + 60, later_delay)]
        rows = [
            make_feed_row(
                **NEW_RUN,
                feed_timestamp=timestamp,
                stop_sequence=stop,
                arrival_delay=delay + stop,
                trip_delay=delay,
            )
            for timestamp, delay in snapshots
            for stop in (1, 2)
        ]
        updates_df = small.trip_updates.union(
            extract_of(trip_updates=rows).trip_updates
        )
        return predict_final_delays(updates_df, TRAIN_BEFORE).drop("final_delay")

    assert_same_result(predict(0), predict(900))


def test_load_model_outperforms_previous_load_on_held_out_days(medium):
    predictions_df = predict_loads(medium.positions, TRAIN_BEFORE)
    assert (
        error_ratio(predictions_df, "predicted_load", "previous_load", "actual_load")
        < 0.6
    )


def test_load_model_has_no_leakage_from_target_stop(small, extract_of):
    def predict(last_load: int):
        rows = [
            make_feed_row(
                **NEW_RUN,
                timestamp=TRAIN_CUTOFF_EPOCH + load,
                current_stop_sequence=stop,
                occupancy_percentage=load,
            )
            for stop, load in enumerate([5, 20, last_load])
        ]
        positions_df = small.positions.union(
            extract_of(vehicle_positions=rows).positions
        )
        return predict_loads(positions_df, TRAIN_BEFORE).drop("actual_load")

    assert_same_result(predict(0), predict(100))


def test_cause_model_uses_full_text_and_ignores_case(extract_of):
    # These alerts are synthetic.
    def make_alert(
        entity_id: str,
        day: int,
        cause: int | None,
        header: str | None,
        description: str | None = None,
    ) -> dict:
        return make_feed_row(
            day,
            entity_id=entity_id,
            cause=cause,
            header_text=header,
            description_text=description,
        )

    train_rows = [
        make_alert(
            f"{cause}-{line}", 1, cause, f"Delays on line {line} because of {reason}"
        )
        for cause, reason in {8: "heavy snow", 10: "bridge works"}.items()
        for line in range(5)
    ]
    test_rows = [
        make_alert("unknown", 1, 1, "  HEAVY SNOW  "),
        make_alert("new", 11, 10, "heavy snow"),
        make_alert("long", 11, None, None, "please wait " * 3000 + "bridge works"),
        make_alert("blank", 11, None, None),
    ]
    predictions_df = predict_causes(
        extract_of(service_alerts=train_rows + test_rows).alerts, TRAIN_BEFORE
    )
    causes = dict(to_tuples(predictions_df.select("entity_id", "predicted_cause")))
    assert causes.pop("blank") in (8, 10)
    assert causes == {"unknown": 8, "new": 8, "long": 10}

    untrained_predictions_df = predict_causes(
        extract_of(service_alerts=test_rows).alerts, TRAIN_BEFORE
    )
    assert (
        to_tuples(untrained_predictions_df.select("predicted_cause")) == [(None,)] * 4
    )


def test_cause_model_accuracy_on_held_out_alerts(medium):
    predictions_df = predict_causes(medium.alerts, TRAIN_BEFORE)
    assert (
        predictions_df.agg(
            avg((col("known_cause") == col("predicted_cause")).cast("int"))
        ).first()[0]
        > 0.8
    )


def compute_inertia(profiles: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        profiles[clusters == c].var(axis=0).sum() * (clusters == c).sum()
        for c in set(clusters)
    )


def test_clustering_converges_with_near_optimal_inertia(spark):
    shares = np.random.default_rng(3).dirichlet(np.ones(4), 8).tolist()
    result = np.array(
        to_tuples(cluster_profiles(spark.createDataFrame(shares, list(SPEED_BANDS))))
    )
    profiles, clusters = result[:, :4], result[:, 4]
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()
    min_inertia = min(
        compute_inertia(profiles, np.array([0, *rest]))
        for rest in itertools.product(range(4), repeat=7)
    )
    assert compute_inertia(profiles, clusters) <= 1.5 * min_inertia


def test_assigns_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    shares = [[1.0, 0.0, 0.0, 0.0]] * 2 + [[0.0, 0.5, 0.5, 0.0]]
    result_df = cluster_profiles(spark.createDataFrame(shares, list(SPEED_BANDS)))
    assert sorted(to_tuples(result_df.select("standing_share", "cluster_id"))) == [
        (0.0, 0),
        (1.0, 1),
        (1.0, 1),
    ]

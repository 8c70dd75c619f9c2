"""Tests for the behaviour model against synthetic clusters and a NumPy reference over all rows."""

from collections import Counter

import numpy as np
import pytest

from skytally.behaviour import reports, scoring, training
from skytally.behaviour.model import BASELINE_MODEL, load_models
from skytally.operators.cleaning import clean
from skytally.plans import anomalies as jobs
from skytally.queries import anomalies, streams
from skytally.schemas import FEATURES
from skytally.streaming.online_model import HALF_LIFE_HOURS
from tests.builders import make_df, make_report
from tests.comparing import rows, run_reference_query, values

OFFSETS = np.vstack([np.diag([2, 50, 0.25]), -np.diag([2, 50, 0.25])])
CLUSTER_POINTS = [
    center + offset for center in BASELINE_MODEL.centers for offset in OFFSETS
]


def make_cleaned_reports(spark, points, **overrides):
    feature_rows = [dict(zip(FEATURES, map(float, point))) for point in points]
    return clean(
        make_df(
            spark, [make_report(**features, **overrides) for features in feature_rows]
        )
    )


class ExpectedClustering:
    """NumPy reference for k-means assignments and metrics on valid airborne reports."""

    def __init__(self, cleaned_rows: list[dict]):
        self.rows = [
            row
            for row in cleaned_rows
            if row["on_ground"] is False
            and row["data_quality_flag"] == "VALID"
            and all(row[name] is not None for name in FEATURES)
        ]
        self.points = to_feature_matrix(self.rows)

    def distances(self, centers, points=None) -> np.ndarray:
        points = self.points if points is None else points
        scaled = (points[:, None] - np.array(centers)) / self.points.std(axis=0, ddof=1)
        return np.linalg.norm(scaled, axis=2)

    def clusters(self, centers) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the points assigned to each centroid and their distances to it."""
        distances = self.distances(centers)
        masks = [distances.argmin(axis=1) == i for i in range(len(centers))]
        return [(self.points[mask], distances[mask, i]) for i, mask in enumerate(masks)]

    def warm_start(self) -> list:
        centers = BASELINE_MODEL.centers
        for _ in range(20):
            assignments = zip(centers, self.clusters(centers))
            centers = [
                members.mean(axis=0) if len(members) else center
                for center, (members, _) in assignments
            ]
        return centers

    def mean_squared_distance(self, centers) -> float:
        return (self.distances(centers).min(axis=1) ** 2).mean()

    def assert_at_rest(self, centers) -> None:
        means = np.array(
            [members.mean(axis=0) for members, _ in self.clusters(centers)]
        )
        assert self.distances(centers, means).diagonal().max() <= 0.05

    def assert_evaluation(self, row: dict) -> None:
        centers = row["centers"]
        self.assert_at_rest(centers)
        scatter = [distances.mean() for _, distances in self.clusters(centers)]
        separation = self.distances(centers, np.array(centers))
        ids = range(len(centers))
        max_ratios = [
            max((scatter[i] + scatter[j]) / separation[i, j] for j in ids if j != i)
            for i in ids
        ]
        assert row["row_count"] == len(self.rows)
        assert row["davies_bouldin_index"] == pytest.approx(np.mean(max_ratios))
        assert row["mean_squared_distance"] == pytest.approx(
            self.mean_squared_distance(centers)
        )

    def assert_clusters(self, actual: list[dict]) -> None:
        assert [row["centroid_id"] for row in actual] == [1, 2, 3, 4, 5]
        for row, (_, distances) in zip(
            actual, self.clusters(to_feature_matrix(actual))
        ):
            assert row["flight_count"] == len(distances)
            assert row["mean_squared_distance"] == pytest.approx((distances**2).mean())


def to_feature_matrix(records: list[dict]) -> np.ndarray:
    return np.array([[row[name] for name in FEATURES] for row in records])


@pytest.fixture(scope="module")
def truth(sample_dir) -> ExpectedClustering:
    return ExpectedClustering(
        run_reference_query(sample_dir, "clean_flights").to_pylist()
    )


def test_training_recovers_synthetic_clusters(spark):
    fit = training.train(make_cleaned_reports(spark, CLUSTER_POINTS))
    assert np.allclose(fit.model.centers, BASELINE_MODEL.centers)
    assert fit.model.deviations == pytest.approx([86.071342, 4391.311955, 7.193448])
    assert fit.mean_squared_distance == pytest.approx(0.000625803, rel=1e-5)
    assert fit.davies_bouldin_index == pytest.approx(0.0290226, rel=1e-5)
    ranked = rows(
        reports.top_anomalies(
            make_cleaned_reports(spark, [*CLUSTER_POINTS, (600, 500, 40)]), fit.model
        )
    )
    assert ranked[0]["velocity"] == 600
    assert {row["anomaly_score"] for row in ranked[1:]} == {0.0348, 0.0232, 0.0114}


def test_extreme_outlier_does_not_leave_empty_clusters(spark):
    points = [(100 + step, 5000, 0.1) for step in range(4)] * 20 + [(1e6, 5000, 0.1)]
    fit = training.train(make_cleaned_reports(spark, points))
    assert [cluster.size for cluster in fit.clusters] == [20, 20, 20, 20, 1]
    assert fit.model.deviations[1:] == [0, 0]


def test_training_raises_on_too_few_distinct_rows(spark):
    for points in ([], CLUSTER_POINTS[:4] * 10):
        with pytest.raises(training.InsufficientDataError, match="5 clusters"):
            training.train(make_cleaned_reports(spark, points))


def test_single_row_is_standardized_to_zero(spark):
    single_row_df = make_cleaned_reports(spark, CLUSTER_POINTS[:1])
    scaled_df = scoring.standardize(single_row_df, training.fit_scaling(single_row_df))
    assert values(scaled_df, *(f"{name}_z" for name in FEATURES)) == [(0, 0, 0)]


def test_ties_resolve_to_lowest_centroid_id(spark):
    midpoint_df = make_cleaned_reports(
        spark, [np.mean(BASELINE_MODEL.centers[3:], axis=0)]
    )
    assert values(scoring.score(midpoint_df, BASELINE_MODEL), "centroid_id") == [(4,)]
    assert values(scoring.predict(midpoint_df, BASELINE_MODEL), "centroid_id") == [(4,)]
    assert [
        c.size for c in training.evaluate(midpoint_df, BASELINE_MODEL).clusters
    ] == [0, 0, 0, 1, 0]


def test_retraining_replaces_stored_model_and_preserves_unused_centroids(
    spark, warehouse
):
    points = [np.add(point, (3, 0, 0)) for point in CLUSTER_POINTS[:24]]
    with pytest.raises(FileNotFoundError, match="behaviour_model"):
        jobs.stored_model(warehouse)
    jobs.install_model(warehouse)
    fit = jobs.retrain_model(warehouse, make_cleaned_reports(spark, points))
    assert jobs.stored_model(warehouse) == fit.model
    assert [center[0] for center in fit.model.centers] == pytest.approx(
        [83, 153, 163, 233, 330]
    )
    assert (fit.clusters[4].size, fit.clusters[4].mean_squared_distance) == (0, None)


def test_regional_model_requires_fifty_distinct_rows(spark, warehouse):
    points = [(100 + step, 5000 + step % 7, 0) for step in range(50)]
    reports_df = make_cleaned_reports(spark, points).union(
        make_cleaned_reports(spark, points[:49] * 3, longitude=100.0)
    )
    jobs.train_regional_models(warehouse, reports_df)
    assert list(load_models(warehouse.dataset(jobs.REGIONAL_MODELS_TABLE))) == [
        "EUROPE"
    ]


def test_reports_are_scored_with_regional_model_or_fallback(spark):
    europe_model = BASELINE_MODEL.with_centers(BASELINE_MODEL.centers[:1])
    cruise_points = [BASELINE_MODEL.centers[3]]
    reports_df = make_cleaned_reports(spark, cruise_points).union(
        make_cleaned_reports(spark, cruise_points, longitude=100.0)
    )
    result_df = reports.regional_top_anomalies(
        reports_df, {"EUROPE": europe_model}, fallback=BASELINE_MODEL
    )
    assert values(result_df, "geographic_region", "anomaly_score") == [
        ("ASIA", 0),
        ("EUROPE", 2.7764),
    ]


def test_warm_start_matches_lloyds_algorithm(spark, data_dir):
    truth = ExpectedClustering(
        run_reference_query(data_dir, "clean_flights").to_pylist()
    )
    actual = rows(anomalies.kmeans_warm_start(spark, data_dir))
    assert to_feature_matrix(actual) == pytest.approx(np.array(truth.warm_start()))
    truth.assert_clusters(actual)


def test_centroid_quality_is_comparable_to_warm_start(spark, sample_dir, truth):
    actual = rows(anomalies.kmeans_centroids(spark, sample_dir))
    by_key = {
        (row["centroid_id"], row["feature"]): row["center_value"] for row in actual
    }
    assert list(by_key) == [
        (centroid_id, name) for centroid_id in range(1, 6) for name in sorted(FEATURES)
    ]
    centers = [
        [by_key[centroid_id, name] for name in FEATURES] for centroid_id in range(1, 6)
    ]
    truth.assert_at_rest(centers)
    warm_start_cost = truth.mean_squared_distance(truth.warm_start())
    assert truth.mean_squared_distance(centers) <= 1.1 * warm_start_cost


def test_evaluation_metrics_match_reference(spark, data_dir):
    (row,) = rows(anomalies.kmeans_evaluate(spark, data_dir))
    ExpectedClustering(
        run_reference_query(data_dir, "clean_flights").to_pylist()
    ).assert_evaluation(row)


def test_each_cluster_count_is_evaluated(spark, sample_dir, truth):
    actual = rows(anomalies.kmeans_choose_k(spark, sample_dir))
    assert [(row["k"], len(row["centers"])) for row in actual] == [
        (k, k) for k in range(2, 9)
    ]
    best = min(actual, key=lambda row: row["davies_bouldin_index"])
    for row in actual:
        truth.assert_evaluation(row)
        assert row["is_best"] == (row is best)


def test_predictions_match_reference(spark, sample_dir, truth):
    actual = rows(anomalies.kmeans_predict(spark, sample_dir))
    centers_by_id = {row["centroid_id"]: row["center"] for row in actual}
    distances = truth.distances(
        [centers_by_id[centroid_id] for centroid_id in range(1, 6)],
        to_feature_matrix(actual),
    )
    ranked = np.array(
        [[tuple(e.values()) for e in r["nearest_centroids_distance"]] for r in actual]
    )
    assert len(actual) == len(truth.rows)
    assert np.array_equal(ranked[..., 0], distances.argsort(axis=1, kind="stable") + 1)
    assert np.allclose(ranked[..., 1], np.sort(distances, axis=1))
    assert np.array_equal(ranked[:, 0, 0], [row["centroid_id"] for row in actual])


def test_cluster_summary_matches_reference(spark, sample_dir, truth):
    actual = rows(anomalies.cluster_summary(spark, sample_dir))
    assert actual == sorted(actual, key=lambda row: -row["avg_anomaly_score"])
    actual.sort(key=lambda row: row["cluster"])
    for row, (members, distances) in zip(
        actual, truth.clusters([row["center"] for row in actual])
    ):
        speed, altitude, vertical_rate = members.mean(axis=0)
        assert row["flight_count"] == len(members)
        assert row["avg_speed_kmh"] == pytest.approx(speed * 3.6, abs=0.05)
        assert row["avg_altitude_m"] == pytest.approx(altitude, abs=0.5)
        assert row["avg_vertical_rate"] == pytest.approx(vertical_rate, abs=0.005)
        assert row["avg_anomaly_score"] == pytest.approx(distances.mean(), abs=0.00005)


def test_regional_models_use_per_region_scaling(spark, sample_dir, truth):
    actual = rows(anomalies.regional_kmeans_models(spark, sample_dir))
    top_anomalies = anomalies.regional_top_anomalies(spark, sample_dir)
    top_anomalies = values(
        top_anomalies, "geographic_region", "anomaly_rank", "anomaly_score"
    )
    for region in {row["geographic_region"] for row in truth.rows}:
        region_truth = ExpectedClustering(
            [row for row in truth.rows if row["geographic_region"] == region]
        )
        clusters = [row for row in actual if row["geographic_region"] == region]
        region_truth.assert_clusters(clusters)
        region_truth.assert_at_rest(to_feature_matrix(clusters))
        expected_scores = np.sort(
            region_truth.distances(to_feature_matrix(clusters)).min(axis=1)
        )[::-1][:10]
        scores = [
            score
            for anomaly_region, _, score in top_anomalies
            if anomaly_region == region
        ]
        assert scores == pytest.approx(expected_scores, abs=0.00005)


def test_online_centroids_match_exponentially_weighted_means(spark, sample_dir, truth):
    actual = rows(streams.stream_kmeans_update(spark, sample_dir))
    timestamps = (
        (row["time_position"], row["ingestion_timestamp"]) for row in truth.rows
    )
    seconds = np.array(
        [
            int(min(event_time or ingested_at, ingested_at).timestamp())
            for event_time, ingested_at in timestamps
        ]
    )
    weights = 0.5 ** ((seconds.max() - seconds) / (HALF_LIFE_HOURS * 3600))
    points = BASELINE_MODEL.standardize(truth.points)
    centers = BASELINE_MODEL.standardize(to_feature_matrix(actual))
    nearest = np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1)
    assert sum(row["flight_count"] for row in actual) == len(points)
    assert sum(row["weight"] for row in actual) == pytest.approx(weights.sum())
    for i, center in enumerate(centers):
        mean = np.average(points, axis=0, weights=weights * (nearest == i))
        assert np.linalg.norm(center - mean) <= 0.05


def test_detection_job_returns_top_anomalies_from_refreshed_reports(spark, sample_dir):
    truth = ExpectedClustering(
        run_reference_query(sample_dir, "cleaning_job").to_pylist()
    )
    actual = rows(anomalies.anomaly_detection_job(spark, sample_dir))
    centers = actual[0]["centers"]
    truth.assert_at_rest(centers)
    expected_scores = np.sort(truth.distances(centers).min(axis=1))[::-1][:50]
    assert [row["anomaly_score"] for row in actual] == pytest.approx(
        expected_scores, abs=0.00005
    )
    nearest = truth.distances(centers, to_feature_matrix(actual)).argmin(axis=1) + 1
    assert [row["predicted_cluster_id"] for row in actual] == list(nearest)
    columns = ("icao24", "callsign", "origin_country", *FEATURES, "geographic_region")
    anomaly_counts, cleaned_counts = (
        Counter(tuple(map(row.get, columns)) for row in records)
        for records in (actual, truth.rows)
    )
    assert anomaly_counts <= cleaned_counts

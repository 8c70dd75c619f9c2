"""Queries for behaviour model training and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.behaviour import reports, scoring, training
from skytally.behaviour.model import WORLDWIDE
from skytally.plans import anomalies
from skytally.plans.cleaning import rebuild_cleaned
from skytally.queries.inputs import (
    create_empty_warehouse,
    read,
    load_usable_reports,
    create_warehouse_with_model,
)
from skytally.schemas import FEATURES, REPORT_KEY


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the cleaned reports and return the top 50 anomalies with the model's centroids."""
    warehouse = create_empty_warehouse(spark)
    rebuild_cleaned(warehouse, read(spark, data_dir))
    result = anomalies.detect_anomalies(warehouse)
    ranked = result.anomalies.orderBy(
        F.desc("anomaly_score"), *result.anomalies.columns
    )
    return ranked.withColumn("centers", F.lit(result.model.centers))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize speed, altitude and vertical rate to z-scores."""
    model_input = load_usable_reports(spark, data_dir).select(*REPORT_KEY, *FEATURES)
    return scoring.standardize(model_input, training.fit_scaling(model_input))


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return its centroids in the original feature units."""
    warehouse = create_empty_warehouse(spark)
    anomalies.train_model(warehouse, load_usable_reports(spark, data_dir))
    return reports.build_centroid_table(spark, anomalies.stored_model(warehouse))


def kmeans_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and evaluate its cluster compactness and separation."""
    return reports.build_evaluation_table(
        spark, training.train(load_usable_reports(spark, data_dir))
    )


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable report with its assigned cluster and its distances to all centroids."""
    warehouse = create_empty_warehouse(spark)
    model_input = load_usable_reports(spark, data_dir)
    anomalies.train_model(warehouse, model_input)
    return scoring.predict(
        model_input.select(*REPORT_KEY, *FEATURES), anomalies.stored_model(warehouse)
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each cluster's size, typical readings and mean anomaly score."""
    model_input = load_usable_reports(spark, data_dir)
    return reports.cluster_summary(model_input, training.train(model_input).model)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters after a warm start from the stored model, preserving cluster IDs."""
    fit = anomalies.retrain_model(
        create_warehouse_with_model(spark), load_usable_reports(spark, data_dir)
    )
    return reports.build_cluster_table(spark, {WORLDWIDE: fit}).drop("scope")


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with two to eight clusters."""
    fits = training.train_for_cluster_counts(
        load_usable_reports(spark, data_dir), range(2, 9)
    )
    return reports.build_comparison_table(spark, fits)


def regional_kmeans_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per region and return their clusters."""
    fits = anomalies.train_regional_models(
        create_empty_warehouse(spark), load_usable_reports(spark, data_dir)
    )
    return reports.build_cluster_table(spark, fits).withColumnRenamed(
        "scope", "geographic_region"
    )


def regional_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 anomalies per region, scored by a model trained on that region."""
    warehouse = create_warehouse_with_model(spark)
    model_input = load_usable_reports(spark, data_dir)
    anomalies.train_regional_models(warehouse, model_input)
    return anomalies.refresh_regional_anomalies(warehouse, model_input)


def top_anomalies_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 anomalies scored by the stored model, without retraining."""
    model = anomalies.stored_model(create_warehouse_with_model(spark))
    return reports.top_anomalies(load_usable_reports(spark, data_dir), model)


def anomalous_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft whose anomaly scores are repeatedly in the top 1% of their cluster."""
    model = anomalies.stored_model(create_warehouse_with_model(spark))
    return reports.anomalous_aircraft(load_usable_reports(spark, data_dir), model)


def daily_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cluster shares and scores, to show when the stored model needs retraining."""
    model = anomalies.stored_model(create_warehouse_with_model(spark))
    return reports.daily_model_drift(load_usable_reports(spark, data_dir), model)


def cluster_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned speed and altitude by cluster for the dashboard's scatter plot."""
    return anomalies.refresh_cluster_scatter(
        create_warehouse_with_model(spark), load_usable_reports(spark, data_dir)
    )

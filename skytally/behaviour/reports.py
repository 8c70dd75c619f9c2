"""Summary tables and anomaly reports for behaviour models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally.behaviour.model import Model
from skytally.behaviour.scoring import get_cluster_center, score, score_by_region
from skytally.behaviour.training import FitResult
from skytally.functions.clock import utc_date
from skytally.functions.measures import (
    avg_altitude_m,
    avg_speed_kmh,
    flight_count,
    round_half_up,
)
from skytally.operators.cleaning import filter_timestamped
from skytally.operators.frames import top_n_per_group, create_local_df
from skytally.operators.quantiles import exact_percentiles
from skytally.schemas import BOOLEAN, DOUBLE, FEATURES, INT, LONG, STRING, struct

SCORE_DECIMALS = 4

_ANOMALY_COLUMNS = (
    "icao24",
    "callsign",
    "origin_country",
    *FEATURES,
    "geographic_region",
)
_EVALUATION_SCHEMA = struct(
    k=INT,
    row_count=LONG,
    davies_bouldin_index=DOUBLE,
    mean_squared_distance=DOUBLE,
    is_best=BOOLEAN,
    centers=ArrayType(ArrayType(DOUBLE)),
)
_CLUSTER_SCHEMA = struct(
    scope=STRING,
    centroid_id=LONG,
    **dict.fromkeys(FEATURES, DOUBLE),
    flight_count=LONG,
    mean_squared_distance=DOUBLE,
)


def build_centroid_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per centroid and feature, in original feature units."""
    rows = [
        {"centroid_id": centroid_id, "feature": feature, "center_value": value}
        for centroid_id, center in enumerate(model.centers, start=1)
        for feature, value in zip(FEATURES, center)
    ]
    return (
        create_local_df(
            spark, rows, struct(centroid_id=LONG, feature=STRING, center_value=DOUBLE)
        )
        .withColumn("center_value", round_half_up("center_value", 2))
        .orderBy("centroid_id", "feature")
    )


def build_comparison_table(
    spark: SparkSession, fits: Mapping[int, FitResult]
) -> DataFrame:
    """Return metrics for each ``k``, flagging the lowest Davies-Bouldin index as ``is_best``."""
    best_k = min(sorted(fits), key=lambda k: fits[k].davies_bouldin_index)
    rows = [
        {
            "k": k,
            "row_count": fit.row_count,
            "davies_bouldin_index": fit.davies_bouldin_index,
            "mean_squared_distance": fit.mean_squared_distance,
            "is_best": k == best_k,
            "centers": fit.model.centers,
        }
        for k, fit in fits.items()
    ]
    return create_local_df(spark, rows, _EVALUATION_SCHEMA)


def build_evaluation_table(spark: SparkSession, fit: FitResult) -> DataFrame:
    """Return a single row of cluster compactness and separation metrics."""
    return build_comparison_table(spark, {len(fit.clusters): fit}).drop("k", "is_best")


def build_cluster_table(
    spark: SparkSession, fits: Mapping[str, FitResult]
) -> DataFrame:
    """Return the centroid, size and mean squared distance of each cluster, per model ``scope``."""
    rows = [
        {
            "scope": scope,
            "centroid_id": centroid_id,
            **dict(zip(FEATURES, center)),
            "flight_count": cluster.size,
            "mean_squared_distance": cluster.mean_squared_distance,
        }
        for scope, fit in fits.items()
        for centroid_id, (center, cluster) in enumerate(
            zip(fit.model.centers, fit.clusters), start=1
        )
    ]
    return create_local_df(spark, rows, _CLUSTER_SCHEMA)


def cluster_summary(reports: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's size and average readings, by descending mean anomaly score."""
    return (
        score(reports, model)
        .groupBy(F.col("centroid_id").alias("cluster"))
        .agg(
            flight_count(),
            avg_speed_kmh(),
            avg_altitude_m(),
            round_half_up("avg(vertical_rate)", 2).alias("avg_vertical_rate"),
            round_half_up("avg(distance)", SCORE_DECIMALS).alias("avg_anomaly_score"),
        )
        .withColumn("center", get_cluster_center(model, "cluster"))
        .orderBy(F.desc("avg_anomaly_score"), "cluster")
    )


def _select_anomaly_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        *_ANOMALY_COLUMNS,
        F.col("centroid_id").alias("predicted_cluster_id"),
        round_half_up("distance", SCORE_DECIMALS).alias("anomaly_score"),
    )


def top_anomalies(reports: DataFrame, model: Model, limit: int = 50) -> DataFrame:
    """Return the ``limit`` reports furthest from their centroid. No threshold is applied."""
    anomalies = _select_anomaly_columns(score(reports, model))
    return anomalies.orderBy(F.desc("anomaly_score"), *_ANOMALY_COLUMNS).limit(limit)


def regional_top_anomalies(
    reports: DataFrame,
    models: Mapping[str, Model],
    fallback: Model,
    limit_per_region: int = 10,
) -> DataFrame:
    """Return the most anomalous reports in each region, scored with that region's model."""
    scored = _select_anomaly_columns(score_by_region(reports, models, fallback))
    order_by = [F.desc("anomaly_score"), *_ANOMALY_COLUMNS]
    return top_n_per_group(
        scored, ["geographic_region"], order_by, limit_per_region, "anomaly_rank"
    )


def cluster_scatter(
    reports: DataFrame,
    model: Model,
    speed_bin_width: int = 10,
    altitude_bin_width: int = 500,
) -> DataFrame:
    """Bin speed and altitude by cluster so the scatter plot does not scale with the row count."""
    return (
        score(reports, model)
        .groupBy(
            F.expr(
                f"floor(velocity / {speed_bin_width}) * {speed_bin_width} AS velocity_from"
            ),
            F.expr(
                f"floor(baro_altitude / {altitude_bin_width}) * {altitude_bin_width} AS altitude_from"
            ),
            "centroid_id",
        )
        .agg(flight_count(), F.max("distance").alias("max_anomaly_score"))
    )


def anomalous_aircraft(
    reports: DataFrame, model: Model, percentile: int = 99, min_anomalies: int = 2
) -> DataFrame:
    """Return aircraft with at least ``min_anomalies`` scores above the cluster ``percentile``."""
    scored = score(reports, model).withColumn(
        "score", round_half_up("distance", SCORE_DECIMALS)
    )
    # Safe to broadcast: one row per cluster.
    thresholds = F.broadcast(
        exact_percentiles(scored, ["centroid_id"], "score", {"usual": percentile})
    )
    return (
        scored.join(thresholds, "centroid_id")
        .groupBy("icao24")
        .agg(
            F.expr("count(*) AS scored_count"),
            F.expr("count_if(score > usual) AS anomalous_count"),
            F.expr("max(score) FILTER (WHERE score > usual) AS max_anomaly_score"),
            F.expr("max(time_position) FILTER (WHERE score > usual) AS last_anomaly"),
        )
        .filter(F.col("anomalous_count") >= min_anomalies)
    )


def daily_model_drift(reports: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's daily share of reports and mean score, alongside its overall share."""
    cluster_aggs = [
        F.expr(
            f"struct({centroid_id}L AS centroid_id, count_if(centroid_id = {centroid_id}) AS flight_count,"
            f" avg(distance) FILTER (WHERE centroid_id = {centroid_id}) AS avg_anomaly_score)"
        )
        for centroid_id in range(1, len(model.centers) + 1)
    ]
    cluster_window = Window.partitionBy("centroid_id")
    overall_share = F.sum("flight_count").over(cluster_window) / F.sum(
        "day_count"
    ).over(cluster_window)
    return (
        score(filter_timestamped(reports), model)
        .groupBy(utc_date("time_position").alias("event_date"))
        .agg(F.count("*").alias("day_count"), F.array(cluster_aggs).alias("clusters"))
        .select("event_date", "day_count", F.inline("clusters"))
        .select(
            "event_date",
            "centroid_id",
            "flight_count",
            (F.col("flight_count") / F.col("day_count")).alias("day_share"),
            overall_share.alias("overall_share"),
            "avg_anomaly_score",
        )
    )

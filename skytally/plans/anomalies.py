"""Jobs that train, store and apply the behaviour model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skytally.behaviour import reports, training
from skytally.behaviour.model import (
    BASELINE_MODEL,
    NUM_CLUSTERS,
    Model,
    load_model,
    load_models,
    save_model,
    save_models,
)
from skytally.behaviour.scoring import prepare_model_input
from skytally.behaviour.training import FitResult
from skytally.sources.warehouse import Warehouse

MODEL_TABLE = "behaviour_model"
REGIONAL_MODELS_TABLE = "regional_behaviour_models"


@dataclass(frozen=True)
class AnomalyDetectionResult:
    """Stored outputs of an anomaly detection run. All four tables describe the same model."""

    model: Model
    evaluation: DataFrame
    centroids: DataFrame
    cluster_summary: DataFrame
    anomalies: DataFrame


def stored_model(warehouse: Warehouse) -> Model:
    """Load the stored model. Raises an error if none has been trained or installed."""
    return load_model(warehouse.dataset(MODEL_TABLE))


def install_model(warehouse: Warehouse, model: Model = BASELINE_MODEL) -> None:
    """Overwrite the stored model with ``model``, by default the built-in flight-phase baseline."""
    save_model(warehouse.dataset(MODEL_TABLE), model)


def train_model(
    warehouse: Warehouse, model_input: DataFrame, k: int = NUM_CLUSTERS
) -> FitResult:
    """Train from scratch and overwrite the stored model."""
    fit = training.train(model_input, k)
    install_model(warehouse, fit.model)
    return fit


def retrain_model(warehouse: Warehouse, model_input: DataFrame) -> FitResult:
    """Warm-start training from the stored model's centroids and overwrite that model."""
    fit = training.retrain(model_input, stored_model(warehouse))
    install_model(warehouse, fit.model)
    return fit


def train_regional_models(
    warehouse: Warehouse, model_input: DataFrame
) -> dict[str, FitResult]:
    """Train one model per region and overwrite the stored regional models."""
    fits = training.train_by_region(model_input)
    models = {region: fit.model for region, fit in fits.items()}
    save_models(warehouse.dataset(REGIONAL_MODELS_TABLE), models)
    return fits


def refresh_regional_anomalies(
    warehouse: Warehouse, model_input: DataFrame
) -> DataFrame:
    """Rebuild the top anomalies per region. Regions without a model use the worldwide model."""
    models = load_models(warehouse.dataset(REGIONAL_MODELS_TABLE))
    anomalies = reports.regional_top_anomalies(
        model_input, models, stored_model(warehouse)
    )
    return warehouse.store("regional_top_anomalies", anomalies)


def refresh_cluster_scatter(warehouse: Warehouse, model_input: DataFrame) -> DataFrame:
    """Rebuild the dashboard's cluster scatter plot dataset using the stored model."""
    scatter = reports.cluster_scatter(model_input, stored_model(warehouse))
    return warehouse.store("cluster_scatter", scatter)


def detect_anomalies(
    warehouse: Warehouse, k: int = NUM_CLUSTERS, warm_start: bool = False
) -> AnomalyDetectionResult:
    """Train and save a model on the cleaned table, then reload it and score that table."""
    spark = warehouse.spark
    model_input = prepare_model_input(warehouse.cleaned.read())
    fit = (
        retrain_model(warehouse, model_input)
        if warm_start
        else train_model(warehouse, model_input, k)
    )
    model = stored_model(warehouse)
    return AnomalyDetectionResult(
        model,
        evaluation=warehouse.store(
            "model_evaluation", reports.build_evaluation_table(spark, fit)
        ),
        centroids=warehouse.store(
            "model_centroids", reports.build_centroid_table(spark, model)
        ),
        cluster_summary=warehouse.store(
            "cluster_summary", reports.cluster_summary(model_input, model)
        ),
        anomalies=warehouse.store(
            "top_anomalies", reports.top_anomalies(model_input, model)
        ),
    )

"""Behaviour model scoring. Centroids are literals in the query plan, so scoring never shuffles."""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.behaviour.model import Model
from skytally.functions.labels import REGIONS
from skytally.functions.sql_text import array_sql
from skytally.operators.cleaning import filter_airborne
from skytally.operators.frames import with_value
from skytally.schemas import FEATURES

REGION_INDEX_SQL = (
    f"array_position({array_sql(map(repr, REGIONS))}, geographic_region) - 1"
)


def prepare_model_input(cleaned: DataFrame) -> DataFrame:
    """Filter to airborne reports where all three features are non-null."""
    return filter_airborne(cleaned).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    )


def array_lookup_sql(table: Sequence[Sequence[float]], index_sql: str) -> str:
    """Return SQL that selects row ``index_sql`` (0-based) from a small numeric lookup table.

    The table is a single literal, so Spark reuses its generated code when only the values change,
    as they do between training iterations.
    """
    table_json = json.dumps([list(map(float, row)) for row in table])
    return f"get(from_json('{table_json}', 'array<array<double>>'), CAST({index_sql} AS int))"


def _with_distances(
    reports: DataFrame, models: Sequence[Model], index_sql: str
) -> DataFrame:
    """Add ``distances`` to the centroids of the model selected by ``index_sql``, in id order."""
    # Pack each model as its divisors followed by its centroids. Missing centroids are padded with
    # infinity so they are never the nearest.
    shape = (1 + max(len(model.centers) for model in models), len(FEATURES))
    params = np.full((len(models), *shape), np.inf)
    for model_params, model in zip(params, models):
        model_params[: 1 + len(model.centers)] = [model.divisors, *model.centers]
    divisors, *centers = np.reshape(
        [f"model[{i}]" for i in range(np.prod(shape))], shape
    )

    def distance_sql(center: Sequence[str]) -> str:
        terms = (
            f"pow(({x} - {coord}) / {divisor}, 2)"
            for x, coord, divisor in zip(FEATURES, center, divisors)
        )
        return f"sqrt({' + '.join(terms)})"

    reports_with_model = reports.withColumn(
        "model", F.expr(array_lookup_sql(params.reshape(len(models), -1), index_sql))
    )
    return with_value(
        reports_with_model, "distances", array_sql(map(distance_sql, centers))
    ).drop("model")


def score_by_model_index(
    reports: DataFrame, models: Sequence[Model], index_sql: str
) -> DataFrame:
    """Like :func:`score`, but select each row's model with the SQL expression ``index_sql``."""
    return _with_distances(reports, models, index_sql).selectExpr(
        "* EXCEPT (distances)",
        "array_position(distances, array_min(distances)) AS centroid_id",
        "array_min(distances) AS distance",
    )


def score(reports: DataFrame, model: Model) -> DataFrame:
    """Add the nearest ``centroid_id`` and the ``distance`` to it. Ties go to the lowest id."""
    return score_by_model_index(reports, [model], "0")


def score_by_region(
    reports: DataFrame, models: Mapping[str, Model], fallback: Model
) -> DataFrame:
    """Like :func:`score`, but use each report's regional model, or ``fallback`` if it has none."""
    return score_by_model_index(
        reports, [models.get(region, fallback) for region in REGIONS], REGION_INDEX_SQL
    )


def get_cluster_center(model: Model, centroid_id_col: str) -> Column:
    """Return the centroid for the id in ``centroid_id_col``, in original feature units."""
    return F.expr(array_lookup_sql(model.centers, f"{centroid_id_col} - 1"))


def predict(reports: DataFrame, model: Model) -> DataFrame:
    """Add the nearest ``centroid_id``, its ``center``, and all centroid distances, ascending."""
    indices = range(len(model.centers))
    distances_sql = array_sql(
        f"struct(distances[{i}] AS distance, {i + 1}L AS id)" for i in indices
    )
    ranking_sql = array_sql(
        f"struct(ranked[{i}].id AS centroid_id, ranked[{i}].distance AS distance)"
        for i in indices
    )
    return (
        _with_distances(reports, [model], "0")
        .transform(with_value, "ranked", f"sort_array({distances_sql})")
        .selectExpr(
            "* EXCEPT (distances, ranked)",
            "ranked[0].id AS centroid_id",
            f"{ranking_sql} AS nearest_centroids_distance",
        )
        .withColumn("center", get_cluster_center(model, "centroid_id"))
    )


def standardize(reports: DataFrame, model: Model) -> DataFrame:
    """Add each feature's z-score as ``<feature>_z``. Constant features get a z-score of 0."""
    return reports.withColumns(
        {
            f"{name}_z": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, model.means, model.deviations)
        }
    )

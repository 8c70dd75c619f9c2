"""K-means training implemented as iterative DataFrame aggregations over all reports.

``pyspark.ml``'s KMeans does not accept initial centroids and fits one model per scan. Here a single
scan updates every model being trained (one per region or one per cluster count) and collects only
a few statistics per cluster. Initializing from a histogram reduces the number of scans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.behaviour.model import NUM_CLUSTERS, Model
from skytally.behaviour.scoring import (
    REGION_INDEX_SQL,
    array_lookup_sql,
    score,
    score_by_model_index,
)
from skytally.behaviour.seeding import compute_initial_centers
from skytally.functions.labels import REGIONS
from skytally.functions.sql_text import array_sql
from skytally.operators.frames import cached
from skytally.schemas import FEATURES

# Training converges when every centroid is within this many standard deviations of its cluster mean.
TOLERANCE = 0.02
MAX_ITERATIONS = 200

# The histogram has at most 25^3 cells per group, each a third of a standard deviation wide. Values
# beyond four standard deviations are clipped to the outer cells. Real traffic occupies about a
# tenth of the cells.
_CELLS_PER_STDDEV = 3
_HISTOGRAM_RADIUS_CELLS = 4 * _CELLS_PER_STDDEV

_FEATURE_MEANS_SQL = array_sql(f"avg({name})" for name in FEATURES)

# A group id and a model being trained on that group's rows.
Candidate = tuple[int, Model]


class InsufficientDataError(ValueError):
    """Raised when there are too few distinct feature rows for the requested number of clusters."""


@dataclass(frozen=True)
class ClusterStats:
    """Statistics for one cluster. If it is empty, the mean is the centroid and distances are None."""

    size: int
    mean: Sequence[float]
    mean_distance: float | None = None
    mean_squared_distance: float | None = None


@dataclass(frozen=True)
class FitResult:
    """A model and its per-cluster statistics."""

    model: Model
    clusters: Sequence[ClusterStats]

    @property
    def row_count(self) -> int:
        return sum(cluster.size for cluster in self.clusters)

    @property
    def mean_squared_distance(self) -> float:
        non_empty = (cluster for cluster in self.clusters if cluster.size)
        return sum(c.size * c.mean_squared_distance for c in non_empty) / self.row_count

    @property
    def davies_bouldin_index(self) -> float:
        """Ratio of cluster dispersion to separation (Davies and Bouldin, 1979). Lower is better."""
        non_empty = [i for i, cluster in enumerate(self.clusters) if cluster.size]
        centers = self.model.standardize(self.model.centers)[non_empty]
        dispersions = np.array([self.clusters[i].mean_distance for i in non_empty])
        center_distances = np.linalg.norm(centers[:, None] - centers[None, :], axis=2)
        np.fill_diagonal(center_distances, np.inf)
        return float(
            ((dispersions[:, None] + dispersions[None, :]) / center_distances)
            .max(axis=1)
            .mean()
        )

    @property
    def largest_move(self) -> float:
        """Maximum centroid shift in the next iteration, in standard deviations."""
        return self.model.largest_move_to(self.improved())

    def improved(self) -> Model:
        return self.model.with_centers([cluster.mean for cluster in self.clusters])


class TrainingSet:
    """Feature rows keyed by a low-cardinality integer ``group`` column."""

    def __init__(self, points: DataFrame):
        self.points = points

    def scalings(self) -> dict[int, Model]:
        """Return each group's means and sample standard deviations as a model without centroids."""
        # Check min = max so a constant feature gets exactly 0 despite floating-point error.
        stddevs = array_sql(
            f"if(min({x}) = max({x}), 0, stddev_samp({x}))" for x in FEATURES
        )
        stats_df = self.points.groupBy("group").agg(
            F.expr(_FEATURE_MEANS_SQL), F.expr(stddevs)
        )
        return {
            group: Model(means, stddevs) for group, means, stddevs in stats_df.collect()
        }

    def histograms(self, scalers: dict[int, Model]) -> dict[int, np.ndarray]:
        """Return the row count and feature means of each non-empty histogram cell, per group."""
        scaling_params = [
            (
                [*scalers[group].means, *scalers[group].divisors]
                if group in scalers
                else []
            )
            for group in range(max(scalers, default=0) + 1)
        ]
        cell_cols = [
            F.expr(
                f"greatest(least(floor(({name} - scaling[{i}]) / scaling[{i + len(FEATURES)}]"
                f" * {_CELLS_PER_STDDEV}), {_HISTOGRAM_RADIUS_CELLS}), -{_HISTOGRAM_RADIUS_CELLS}) AS cell_{i}"
            )
            for i, name in enumerate(FEATURES)
        ]
        cells_df = (
            self.points.withColumn(
                "scaling", F.expr(array_lookup_sql(scaling_params, "group"))
            )
            .groupBy("group", *cell_cols)
            .agg(
                F.count("*").alias("size"),
                *(F.avg(name).alias(name) for name in FEATURES),
            )
        )
        # Sort by cell so centroid initialization does not depend on the input partitioning.
        histograms = defaultdict(list)
        for row in sorted(cells_df.collect()):
            histograms[row.group].append(row[-1 - len(FEATURES) :])
        return {group: np.array(rows) for group, rows in histograms.items()}

    def distinct_rows(self, groups: Sequence[int]) -> dict[int, int]:
        distinct_df = self.points.filter(F.col("group").isin(*groups)).distinct()
        return dict(distinct_df.groupBy("group").count().collect())

    def fit(self, candidates: Sequence[Candidate]) -> list[FitResult]:
        """Assign every row to its nearest centroid for each model in its group, in one scan."""
        groups, models = zip(*candidates)
        indices_by_group = [
            np.flatnonzero(np.equal(groups, group)) for group in range(max(groups) + 1)
        ]
        exploded_df = self.points.selectExpr(
            "*", f"explode({array_lookup_sql(indices_by_group, 'group')}) AS candidate"
        )
        stats_df = (
            score_by_model_index(exploded_df, models, "candidate")
            .groupBy(F.expr("int(candidate)"), F.expr("centroid_id - 1"))
            .agg(
                F.expr(
                    f"struct(count(*), {_FEATURE_MEANS_SQL}, avg(distance), avg(distance * distance))"
                )
            )
        )
        cluster_stats = {
            (i, j): ClusterStats(*stats) for i, j, stats in stats_df.collect()
        }
        return [
            FitResult(
                model,
                [
                    cluster_stats.get((i, j), ClusterStats(0, center))
                    for j, center in enumerate(model.centers)
                ],
            )
            for i, model in enumerate(models)
        ]

    def converge(self, candidates: Sequence[Candidate]) -> list[FitResult]:
        """Run Lloyd's algorithm until every model has converged with no empty clusters."""
        pending = dict(enumerate(candidates))
        converged = {}
        for _ in range(MAX_ITERATIONS):
            if not pending:
                return [converged[index] for index in range(len(candidates))]
            for index, fit in zip(list(pending), self.fit(list(pending.values()))):
                group, _ = pending.pop(index)
                if not all(cluster.size for cluster in fit.clusters):
                    pending[index] = (group, self._with_empty_cluster_moved(group, fit))
                elif fit.largest_move > TOLERANCE:
                    pending[index] = (group, fit.improved())
                else:
                    converged[index] = fit
        raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")

    def _with_empty_cluster_moved(self, group: int, fit: FitResult) -> Model:
        """Relocate the first empty cluster to the point furthest from its nearest centroid."""
        scored = score(self.points.filter(F.col("group") == group), fit.model)
        furthest_point = (
            scored.orderBy(F.desc("distance"), *FEATURES).select(*FEATURES).first()
        )
        centers = list(fit.model.centers)
        centers[[cluster.size for cluster in fit.clusters].index(0)] = list(
            furthest_point
        )
        return fit.model.with_centers(centers)


def _select_features(reports: DataFrame, group_sql: str = "0") -> DataFrame:
    return reports.selectExpr(f"int({group_sql}) AS group", *FEATURES)


@contextmanager
def _cached_training_set(
    reports: DataFrame, group_sql: str = "0"
) -> Iterator[TrainingSet]:
    with cached(_select_features(reports, group_sql)) as points:
        yield TrainingSet(points)


def _sort_clusters_by_speed(fit: FitResult) -> FitResult:
    """Sort clusters by ascending speed so that ids are comparable across similar models."""
    centers, clusters = zip(
        *sorted(zip(fit.model.centers, fit.clusters), key=lambda pair: pair[0])
    )
    return FitResult(fit.model.with_centers(centers), clusters)


def _train_groups(
    reports: DataFrame,
    group_sql: str,
    k_values: Sequence[int],
    min_distinct: int,
    seed: int,
) -> dict[tuple[int, int], FitResult]:
    """Train a model per group and cluster count, skipping groups with too few distinct rows."""
    with _cached_training_set(reports, group_sql) as training_set:
        scalers = training_set.scalings()
        histograms = training_set.histograms(scalers)
        # The number of non-empty cells is a lower bound on the distinct row count, so only groups
        # with too few cells need an exact count.
        distinct_counts = {group: len(cells) for group, cells in histograms.items()}
        if sparse_groups := [
            group
            for group, cell_count in distinct_counts.items()
            if cell_count < min_distinct
        ]:
            distinct_counts |= training_set.distinct_rows(sparse_groups)
        model_keys = [
            (g, k)
            for g in sorted(distinct_counts)
            if distinct_counts[g] >= min_distinct
            for k in k_values
        ]

        def init_candidate(group: int, k: int) -> Candidate:
            scaler, cells = scalers[group], histograms[group]
            initial_centers = compute_initial_centers(
                scaler.standardize(cells[:, 1:]), cells[:, 0], k, seed
            )
            return group, scaler.with_centers(
                initial_centers * scaler.deviations + scaler.means
            )

        fits = training_set.converge(
            [init_candidate(group, k) for group, k in model_keys]
        )
        return dict(zip(model_keys, map(_sort_clusters_by_speed, fits)))


def train_for_cluster_counts(
    reports: DataFrame, k_values: Sequence[int], seed: int = 0
) -> dict[int, FitResult]:
    """Train one model on all ``reports`` for each cluster count in ``k_values``."""
    fits = _train_groups(reports, "0", k_values, max(k_values), seed)
    if not fits:
        raise InsufficientDataError(
            f"{max(k_values)} clusters need at least as many distinct feature rows"
        )
    return {k: fit for (_, k), fit in fits.items()}


def train(reports: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0) -> FitResult:
    return train_for_cluster_counts(reports, [k], seed)[k]


def train_by_region(
    reports: DataFrame, k: int = NUM_CLUSTERS, min_distinct: int = 50, seed: int = 0
) -> dict[str, FitResult]:
    """Train a separately scaled model for each region.

    Regions with fewer than ``max(k, min_distinct)`` distinct feature rows are skipped.
    """
    fits = _train_groups(reports, REGION_INDEX_SQL, [k], max(k, min_distinct), seed)
    return {REGIONS[region_index]: fit for (region_index, _), fit in fits.items()}


def retrain(
    reports: DataFrame, initial_model: Model, max_iterations: int = 20
) -> FitResult:
    """Warm-start from ``initial_model`` with refitted feature scaling, preserving cluster ids.

    Centroids of empty clusters are left unchanged.
    """
    with _cached_training_set(reports) as training_set:
        scaler = training_set.scalings().get(0, initial_model)
        (fit,) = training_set.fit([(0, scaler.with_centers(initial_model.centers))])
        for _ in range(max_iterations):
            # Use a tolerance because floating-point sums vary slightly with summation order.
            if fit.largest_move < 1e-13:
                break
            (fit,) = training_set.fit([(0, fit.improved())])
        return fit


def fit_scaling(reports: DataFrame) -> Model:
    """Return the feature means and sample standard deviations as a model without centroids."""
    return TrainingSet(_select_features(reports)).scalings().get(0, Model())


def evaluate(reports: DataFrame, model: Model) -> FitResult:
    """Compute per-cluster statistics for ``reports`` using an existing model."""
    return TrainingSet(_select_features(reports)).fit([(0, model)])[0]

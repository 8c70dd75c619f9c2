"""A streaming k-means behaviour model with exponential time decay.

Each centroid is the weighted mean of its assigned reports. A report's weight halves for every
half-life of event time behind the latest report, so late reports are already decayed on arrival.
Cluster IDs and feature scaling are fixed by the initial model to keep scores comparable.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skytally.behaviour.model import MODEL_SCHEMA, WORLDWIDE, Model
from skytally.behaviour.scoring import prepare_model_input, score
from skytally.behaviour.training import MAX_ITERATIONS, TOLERANCE
from skytally.functions.clock import SECONDS_PER_HOUR
from skytally.operators.cleaning import clean
from skytally.operators.frames import cached, create_local_df
from skytally.schemas import DOUBLE, FEATURES, LONG, struct
from skytally.sources.warehouse import Warehouse
from skytally.streaming import running

ONLINE_MODEL_TABLE = "online_behaviour_model"
HALF_LIFE_HOURS = 72.0

# The state schema extends the model schema, so stored state can be used directly for scoring.
_STATE = struct(
    MODEL_SCHEMA, weights=ArrayType(DOUBLE), counts=ArrayType(LONG), as_of=LONG
)


@dataclass(frozen=True)
class _ModelState:
    """Centroids, their decayed weights and report counts, and latest event time (epoch seconds)."""

    model: Model
    weights: np.ndarray
    counts: np.ndarray
    as_of: int | None


def _update_state(
    prior_state: _ModelState, reports_df: DataFrame, assign_by: Model
) -> _ModelState:
    """Return the state after adding each weighted report to its nearest ``assign_by`` cluster."""
    sum_exprs = [
        F.sum("weight"),
        *(F.expr(f"sum(weight * {name})") for name in FEATURES),
    ]
    totals_df = (
        score(reports_df, assign_by)
        .groupBy("centroid_id")
        .agg(F.count("*"), *sum_exprs)
    )
    centers = np.array(prior_state.model.centers)
    weights = prior_state.weights.copy()
    counts = prior_state.counts.copy()
    for centroid_id, count, weight, *weighted_sums in totals_df.collect():
        i = centroid_id - 1
        if weight > 0:
            centers[i] = (centers[i] * weights[i] + weighted_sums) / (
                weights[i] + weight
            )
        weights[i] += weight
        counts[i] += count
    return _ModelState(
        prior_state.model.with_centers(centers), weights, counts, prior_state.as_of
    )


class OnlineModel:
    """An incrementally trained model, versioned per micro-batch so that replays are idempotent."""

    def __init__(
        self,
        warehouse: Warehouse,
        raw: DataFrame,
        initial: Model,
        half_life_hours: float = HALF_LIFE_HOURS,
    ):
        self.warehouse = warehouse
        self.raw = raw
        self.table = warehouse.dataset(ONLINE_MODEL_TABLE)
        self.initial = initial
        self.half_life_seconds = half_life_hours * SECONDS_PER_HOUR

    def start(self, cadence_seconds: float | None = None) -> StreamingQuery:
        # Cap event time at ingestion time so one future-dated report cannot decay all history.
        event_time = F.unix_seconds(
            F.least("time_position", "ingestion_timestamp")
        ).alias("second")
        reports_df = prepare_model_input(clean(self.raw)).select(*FEATURES, event_time)
        checkpoint = self.warehouse.checkpoint(ONLINE_MODEL_TABLE)
        return running.start(reports_df, self.store, checkpoint, cadence_seconds)

    def store(self, reports_df: DataFrame, load_id: str) -> None:
        if self.table.has(load_id):
            return
        with cached(reports_df) as reports_df:
            (max_event_time,) = reports_df.agg(F.max("second")).first()
            if max_event_time is None:
                return
            prior_state = self._faded_to(max_event_time)
            half_lives = (prior_state.as_of - F.col("second")) / self.half_life_seconds
            weighted_df, model = (
                reports_df.withColumn("weight", F.pow(0.5, half_lives)),
                prior_state.model,
            )
            # A batch that is large relative to the history shifts the centroids, so reassign its
            # reports until the centroids converge.
            for _ in range(MAX_ITERATIONS):
                state = _update_state(prior_state, weighted_df, assign_by=model)
                if model.largest_move_to(state.model) <= TOLERANCE:
                    break
                model = state.model
            else:
                raise RuntimeError(
                    f"The centres did not settle in {MAX_ITERATIONS} iterations"
                )
        self.table.replace(self._as_frame(state), load_id)

    def clusters(self) -> DataFrame:
        """Return each current centroid with its report count and share of the decayed weight."""
        total_weight_sql = "aggregate(weights, 0D, (so_far, next) -> so_far + next)"
        return (
            self._stored()
            .selectExpr("*", "posexplode(centers) AS (i, center)")
            .selectExpr(
                "i + 1L AS centroid_id",
                *(f"center[{i}] AS {name}" for i, name in enumerate(FEATURES)),
                "counts[i] AS flight_count",
                "weights[i] AS weight",
                f"try_divide(weights[i], {total_weight_sql}) AS weight_share",
                "timestamp_seconds(as_of) AS as_of",
            )
        )

    def _stored(self) -> DataFrame:
        if self.table.newest():
            return self.table.read(_STATE)
        zeros = np.zeros(len(self.initial.centers))
        return self._as_frame(_ModelState(self.initial, zeros, zeros.astype(int), None))

    def _faded_to(self, second: int) -> _ModelState:
        row = self._stored().first()
        prior_as_of = second if row.as_of is None else row.as_of
        as_of = max(prior_as_of, second)
        decay_factor = 0.5 ** ((as_of - prior_as_of) / self.half_life_seconds)
        model = Model(row.means, row.deviations, row.centers)
        return _ModelState(
            model, np.array(row.weights) * decay_factor, np.array(row.counts), as_of
        )

    def _as_frame(self, state: _ModelState) -> DataFrame:
        row = {
            "scope": WORLDWIDE,
            **asdict(state.model),
            "weights": state.weights.tolist(),
            "counts": state.counts.tolist(),
            "as_of": state.as_of,
        }
        return create_local_df(self.warehouse.spark, [row], _STATE)

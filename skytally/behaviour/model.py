"""Behaviour model definition and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql.types import ArrayType

from skytally.operators.frames import create_local_df
from skytally.schemas import DOUBLE, FEATURES, STRING, struct
from skytally.sources.tables import ReplacedTable

NUM_CLUSTERS = 5

# Scope of the global (non-regional) model.
WORLDWIDE = "WORLDWIDE"

MODEL_SCHEMA = struct(
    scope=STRING,
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
    centers=ArrayType(ArrayType(DOUBLE)),
)


@dataclass(frozen=True)
class Model:
    """K-means centroids in original feature units, with their feature scaling parameters.

    Distance is Euclidean after dividing each feature by its standard deviation. Constant features
    (standard deviation 0) do not contribute. Cluster ids are 1-based, in the order of ``centers``.
    """

    means: Sequence[float] = (0.0,) * len(FEATURES)
    deviations: Sequence[float] = (0.0,) * len(FEATURES)
    centers: Sequence[Sequence[float]] = ()

    @property
    def divisors(self) -> list[float]:
        return [float(stddev or "inf") for stddev in self.deviations]

    def standardize(self, points: Sequence[Sequence[float]]) -> np.ndarray:
        return (np.asarray(points, dtype=float) - self.means) / self.divisors

    def largest_move_to(self, other: "Model") -> float:
        """Return the maximum scaled distance from a centroid to its counterpart in ``other``."""
        shifts = np.subtract(other.centers, self.centers) / self.divisors
        return float(np.linalg.norm(shifts, axis=1).max())

    def with_centers(self, centers: Sequence[Sequence[float]]) -> "Model":
        return Model(
            self.means, self.deviations, np.asarray(centers, dtype=float).tolist()
        )


# Default model for a new warehouse. Its centroids are typical readings for approach, climb,
# descent, cruise and high-speed, high-altitude flight.
BASELINE_MODEL = Model(
    means=[190.0, 6600.0, 0.0],
    deviations=[86.0, 4400.0, 7.2],
    centers=[
        [80.0, 1000.0, -5.0],
        [150.0, 4000.0, 10.0],
        [160.0, 5000.0, -10.0],
        [230.0, 10000.0, 0.0],
        [330.0, 13000.0, 5.0],
    ],
)


def save_models(table: ReplacedTable, models: Mapping[str, Model]) -> None:
    """Overwrite the table with one model per scope."""
    rows = [{"scope": scope, **asdict(model)} for scope, model in models.items()]
    table.replace(create_local_df(table.spark, rows, MODEL_SCHEMA).coalesce(1))


def save_model(table: ReplacedTable, model: Model) -> None:
    save_models(table, {WORLDWIDE: model})


def load_models(table: ReplacedTable) -> dict[str, Model]:
    rows = table.read(MODEL_SCHEMA).collect()
    return {row.scope: Model(row.means, row.deviations, row.centers) for row in rows}


def load_model(table: ReplacedTable) -> Model:
    return load_models(table)[WORLDWIDE]

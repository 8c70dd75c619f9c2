"""Detect close encounters between aircraft with an equi-join on spatiotemporal grid cells.

Each point is indexed in one cell and probes the two or three cells that its search range overlaps.
Latitude bands have fewer cells towards the poles, to keep cell size uniform, and wrap at the
antimeridian.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_M, distance_m
from skytally.functions.measures import round_half_up
from skytally.functions.sql_text import struct_sql
from skytally.operators.frames import broadcast_if_small, checkpointed
from skytally.operators.tracks import gap, track_points

# Cell size as a multiple of the separation threshold. Larger cells replicate fewer rows, but
# produce more candidate pairs.
_CELL_SIZE_FACTOR = 6

# Cells with more points than this are sharded across tasks to limit skew.
MAX_CELL_POINTS = 500


@dataclass(frozen=True)
class SeparationThresholds:
    """Separation limits for an encounter. Defaults are five nautical miles and about 1,000 feet."""

    seconds: int = 15
    horizontal_m: float = 9260.0
    vertical_m: float = 300.0


class _Grid:
    """Grid keyed by time ``slot``, altitude ``layer``, latitude ``band`` and longitude ``column``."""

    def __init__(self, thresholds: SeparationThresholds):
        self.limit = thresholds
        # The margin keeps a pair exactly on the threshold from being lost to floating-point error.
        self.reach_degrees = math.degrees(thresholds.horizontal_m / EARTH_RADIUS_M) * (
            1 + 1e-6
        )
        self.cell_degrees = _CELL_SIZE_FACTOR * self.reach_degrees
        circle_degrees = f"360 * cos(radians((band + 0.5D) * {self.cell_degrees}))"
        self.columns = (
            f"greatest(floor({circle_degrees} / {self.cell_degrees}), 1) AS columns"
        )
        self.cell = "xxhash64(slot, layer, band, pmod(column, columns)) AS cell"

    def homes(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each point."""
        return (
            points.selectExpr("*", f"{self._band()} AS band")
            .selectExpr(
                "*",
                self.columns,
                f"{self._layer()} AS layer",
                f"{self._slot()} AS slot",
            )
            .selectExpr("*", f"{self._column()} AS column")
            .selectExpr(*points.columns, self.cell)
        )

    def visits(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every ``cell`` that could hold a match at the same time or later."""
        radius = self.reach_degrees
        vertical_m = self.limit.vertical_m
        max_gap = self.limit.seconds
        sine = f"try_divide(sin(radians({radius})), cos(radians(latitude)))"
        # A search radius that covers a pole spans all longitudes.
        lon_radius = f"if({sine} < 1, degrees(asin({sine})), 180) AS sideways"
        west = self._column("-sideways")
        east = f"least({self._column('sideways')}, {west} + columns - 1)"

        def explode_range_sql(name: str, first: str, last: str) -> str:
            return f"explode(sequence({first}, {last})) AS {name}"

        return (
            points.selectExpr("*", lon_radius)
            .selectExpr(
                "*", explode_range_sql("band", self._band(-radius), self._band(radius))
            )
            .selectExpr("*", self.columns)
            .selectExpr("*", explode_range_sql("column", west, east))
            .selectExpr(
                "*",
                explode_range_sql(
                    "layer", self._layer(-vertical_m), self._layer(vertical_m)
                ),
            )
            .selectExpr(
                "*", explode_range_sql("slot", self._slot(), self._slot(max_gap))
            )
            .selectExpr(*points.columns, self.cell)
        )

    def _slot(self, offset: int = 0) -> str:
        seconds = _CELL_SIZE_FACTOR * max(self.limit.seconds, 1)
        return f"floor((unix_seconds(time_position) + {offset}) / {seconds})"

    def _layer(self, offset: float = 0) -> str:
        return f"floor((baro_altitude + {offset}) / {_CELL_SIZE_FACTOR * self.limit.vertical_m})"

    def _band(self, offset: float = 0) -> str:
        return f"floor((latitude + {offset}) / {self.cell_degrees})"

    def _column(self, offset: str = "0") -> str:
        return f"floor((longitude + {offset} + 180) / 360 * columns)"


def _find_candidate_pairs(
    points: DataFrame, grid: _Grid, max_cell_points: int
) -> DataFrame:
    """Pair each probe point (``visitor``) with every point (``resident``) in the cells it probes.

    The points of a skewed cell are hashed into shards, and its probes are replicated to each shard.
    """
    indexed_points = grid.homes(points)
    point_struct = struct_sql(points.columns)
    shard_counts = indexed_points.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {max_cell_points}) AS shards")
    )
    skewed_cells = broadcast_if_small(shard_counts.filter("shards > 1"))
    hashed_shard = "pmod(xxhash64(icao24, time_position), coalesce(shards, 1)) AS shard"
    all_shards = "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
    targets = indexed_points.join(skewed_cells, "cell", "left")
    probes = grid.visits(points).join(skewed_cells, "cell", "left")
    return probes.selectExpr("cell", all_shards, f"{point_struct} AS visitor").join(
        targets.selectExpr("cell", hashed_shard, f"{point_struct} AS resident"),
        ["cell", "shard"],
    )


def close_encounters(
    raw: DataFrame,
    thresholds: SeparationThresholds = SeparationThresholds(),
    max_cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return one row per pair of airborne aircraft with reports within ``thresholds`` of each other."""
    points = checkpointed(
        track_points(raw, "baro_altitude", "on_ground")
        .filter("NOT on_ground AND baro_altitude IS NOT NULL")
        .drop("on_ground")
    )
    return (
        _find_candidate_pairs(points, _Grid(thresholds), max_cell_points)
        .filter(gap("visitor", "resident").between(0, thresholds.seconds))
        .filter(
            f"abs(visitor.baro_altitude - resident.baro_altitude) < {thresholds.vertical_m}"
        )
        .filter("visitor.icao24 != resident.icao24")
        # Points with the same timestamp match in both directions, so deduplicate those pairs.
        .filter(
            "visitor.time_position < resident.time_position OR visitor.icao24 < resident.icao24"
        )
        .withColumn("metres", distance_m("visitor", "resident"))
        .filter(f"metres <= {thresholds.horizontal_m}")
        .groupBy(
            F.expr("least(visitor.icao24, resident.icao24) AS icao24_a"),
            F.expr("greatest(visitor.icao24, resident.icao24) AS icao24_b"),
        )
        .agg(
            F.expr("count(*) AS meeting_count"),
            F.expr("min(visitor.time_position) AS first_time"),
            F.expr("max(resident.time_position) AS last_time"),
            round_half_up("min(metres)").alias("min_distance_m"),
        )
    )

"""Find congested areas of any shape as connected components of busy cells on a quarter-degree grid.

The grid has about a million cells regardless of the number of reports, which bounds the size of
every dataset here that is keyed by cell.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import flight_count, unique_aircraft
from skytally.operators.cleaning import filter_airborne
from skytally.operators.frames import checkpointed

_CELLS_PER_DEGREE = 4
_COLUMNS = 360 * _CELLS_PER_DEGREE
_EQUATOR_ROW = 90 * _CELLS_PER_DEGREE
# Two extra rows: one for latitude 90, and one for that row's upper corners.
_ROWS = 2 * _EQUATOR_ROW + 2
_CORNER_ID_OFFSET = _COLUMNS * _ROWS
_TILE_CELLS = 120

# Cell IDs are column-major, starting from the south-west. Longitude 180 wraps to -180.
_CELL_ID_EXPR = (
    f"pmod(floor(longitude * {_CELLS_PER_DEGREE}) + {_COLUMNS // 2}, {_COLUMNS}) * {_ROWS}"
    f" + floor(latitude * {_CELLS_PER_DEGREE}) + {_EQUATOR_ROW}"
)


def _with_grid_coordinates(rows: DataFrame, number: str) -> DataFrame:
    """Add zero-based ``x`` and ``y`` coordinates for the cell or corner ID in column ``number``."""
    x = f"{number} % {_CORNER_ID_OFFSET} div {_ROWS}"
    y = f"{number} % {_ROWS}"
    return rows.selectExpr("*", f"{x} AS x", f"{y} AS y")


def _connected_components_per_tile(edges: DataFrame) -> DataFrame:
    """Find the connected components of the edges ``(a, b)`` within each ``tile``.

    Each ``node`` is labelled with ``least``, the smallest node ID in its component.
    """

    # Nested so that it is pickled by value and workers do not need this package installed.
    def union_find(tile_edges: pd.DataFrame) -> pd.DataFrame:
        parent = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(tile_edges["a"], tile_edges["b"]):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
        return pd.DataFrame(
            {"node": list(parent), "least": [find_root(node) for node in parent]}
        )

    return edges.groupBy("tile").applyInPandas(union_find, "node long, least long")


def _with_hotspot_ids(busy_cells: DataFrame) -> DataFrame:
    """Add a ``hotspot`` ID to each busy cell: the smallest cell ID in its connected component.

    Cells are adjacent if they share a corner. Components are first computed per tile, then merged
    through the corners on tile borders, of which the whole grid has under 20,000. A component of
    any size therefore takes two passes.
    """
    corners = ", ".join(
        f"{_CORNER_ID_OFFSET} + (x + {dx}) % {_COLUMNS} * {_ROWS} + y + {dy}"
        for dx in (0, 1)
        for dy in (0, 1)
    )
    cell_corners = _with_grid_coordinates(busy_cells, "cell").selectExpr(
        f"x div {_TILE_CELLS} * {_ROWS} + y div {_TILE_CELLS} AS tile",
        "cell AS a",
        f"explode(array({corners})) AS b",
    )
    tile_components = checkpointed(_connected_components_per_tile(cell_corners))
    border_edges = (
        _with_grid_coordinates(tile_components, "node")
        .where(
            f"node >= {_CORNER_ID_OFFSET} AND (x % {_TILE_CELLS} = 0 OR y % {_TILE_CELLS} = 0)"
        )
        .selectExpr("'borders' AS tile", "least AS a", "node AS b")
    )
    merged_components = _connected_components_per_tile(border_edges).toDF(
        "piece", "joined_piece"
    )
    return (
        tile_components.toDF("cell", "piece")
        .join(F.broadcast(busy_cells), "cell")
        .join(F.broadcast(merged_components), "piece", "left")
        .select(
            *busy_cells.columns, F.coalesce("joined_piece", "piece").alias("hotspot")
        )
    )


def congestion_hotspots(cleaned: DataFrame) -> DataFrame:
    """Return one row per group of adjacent cells that each have an above-average report count."""
    reports = filter_airborne(cleaned).selectExpr(f"{_CELL_ID_EXPR} AS cell", "icao24")
    cell_counts = checkpointed(
        reports.groupBy("cell").agg(F.count("*").alias("cell_flights"))
    )
    busy_cells = cell_counts.where(
        F.col("cell_flights") > cell_counts.select(F.avg("cell_flights")).scalar()
    )
    hotspot_cells = checkpointed(_with_hotspot_ids(busy_cells))
    hotspot_stats = hotspot_cells.groupBy("hotspot").agg(
        F.count("*").alias("cell_count"),
        F.max("cell_flights").alias("peak_cell_flights"),
    )
    return (
        reports.join(F.broadcast(hotspot_cells), "cell")
        .groupBy("hotspot")
        .agg(flight_count(), unique_aircraft())
        .join(F.broadcast(hotspot_stats), "hotspot")
        .transform(_with_grid_coordinates, "hotspot")
        .selectExpr(
            f"int(x - {_COLUMNS // 2}) AS cell_x",
            f"int(y - {_EQUATOR_ROW}) AS cell_y",
            "cell_count",
            "flight_count",
            "unique_aircraft",
            "peak_cell_flights",
        )
    )

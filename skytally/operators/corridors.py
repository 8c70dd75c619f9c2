"""Air corridors: clusters of flight legs that follow nearly the same path in the same direction.

1. Each leg is resampled to a few waypoints, evenly spaced between its endpoints.
2. Several offset grids, from fine to coarse, each assign a leg to a cell keyed by its start, middle
   and end. A leg's density is the number of other legs, summed over all its cells.
3. A leg is first compared with the densest leg of each of its cells, and the densest one within its
   radius becomes its leader, as in density-peak clustering. This clusters a busy route in linear
   time. Legs that resolve to the same root form a bundle, and an unlinked leg is a singleton bundle.
4. Every root then runs an exact radius search and merges its bundle into the busiest neighbouring
   corridor, until no root has a leg of a busier corridor within its radius. A leg therefore remains
   a singleton only if no other leg is within its radius.
"""

import uuid
from collections.abc import Iterable
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_HOUR, period_number, seconds_between
from skytally.functions.geo import distance_m, from_cartesian, to_cartesian
from skytally.functions.measures import round_half_up, unique_aircraft
from skytally.functions.sql_text import array_sql, struct_sql
from skytally.operators import tracks
from skytally.operators.frames import (
    broadcast_if_small,
    checkpointed,
    create_local_df,
    union_all,
)
from skytally.operators.sequences import Measure
from skytally.schemas import LONG, struct
from skytally.session import scratch_path
from skytally.sources.folders import Folder

WAYPOINTS = 7

# A shape is a flat array of its waypoints' x, y and z. These are each waypoint's indices into it.
_AXES = range(3)
_WAYPOINT_INDICES = [
    range(3 * waypoint, 3 * waypoint + 3) for waypoint in range(WAYPOINTS)
]
_START = _WAYPOINT_INDICES[0]
_MIDDLE = _WAYPOINT_INDICES[WAYPOINTS // 2]
_END = _WAYPOINT_INDICES[-1]

# The cell sizes of the grids, in corridor widths.
_GRID_SCALES = (0.125, 0.25, 0.25, 0.5, 0.5, 1, 1, 2, 2, 3, 3, 4)

# A short leg's corridor is narrower: a fraction of its length, subject to a minimum in metres.
_WIDTH_PER_LENGTH = 0.25
_MIN_WIDTH_M = 2000

# Cell size for the exact search, in corridor widths. Larger cells replicate fewer rows, but
# produce more candidate pairs.
_SEARCH_CELL_SCALE = 4

# In the exact search, cells with more legs than this are sharded across tasks to limit skew.
MAX_CELL_LEGS = 500


def _is_plausible_step() -> Column:
    """Check that one aircraft could fly a step, so bad fixes and shared addresses don't distort paths."""
    return (
        F.expr("NOT previous.on_ground AND NOT current.on_ground")
        & (tracks.gap() <= tracks.MAX_GAP_SECONDS)
        & (distance_m("previous", "current") <= tracks.gap() * tracks.MAX_SPEED_MS)
    )


def _join_steps_to_legs(steps: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the steps that belong to a leg, with that leg's columns added.

    Legs of one ICAO address do not overlap, so this is an as-of join: a window forward-fills the
    latest leg that began before each step's ``time``. A regular join would compare every step of a
    shared address with all its legs in that hour.
    """
    leg_struct = f"{struct_sql(legs.drop('icao24', 'hour').columns)} AS leg"
    leg_starts = legs.selectExpr(
        "icao24", "hour", "leg_start AS time", "true AS is_start", leg_struct
    )
    window_spec = "PARTITION BY icao24, hour ORDER BY time, is_start NULLS FIRST"
    return (
        steps.unionByName(leg_starts, allowMissingColumns=True)
        .withColumn(
            "leg",
            F.expr(f"last(leg, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"),
        )
        .filter("is_start IS NULL AND time <= leg.leg_end")
        .select(*steps.columns, "leg.*")
    )


def _cartesian_columns(point: str, prefix: str) -> list[Column]:
    """Return a point's Cartesian vector as one column per axis, which is faster in Spark than an array."""
    return [to_cartesian(point)[i].alias(f"{prefix}_{i}") for i in _AXES]


def compute_leg_shapes(raw: DataFrame) -> DataFrame:
    """Compute the ``shape`` and ``metres`` flown for every leg with at least two points.

    A waypoint is where the leg first reached a given fraction of the way from start to end, so it
    is independent of speed and reporting frequency. A leg that turns back, such as a round trip,
    makes no such progress, so its waypoints are spaced by time instead.
    """
    points = tracks.points_with_ground_flag(raw)
    hours = F.sequence(
        *(
            period_number(f"{end}.time_position", SECONDS_PER_HOUR)
            for end in ("first", "last")
        )
    )
    distance_flown = Measure(
        "metres", "sum", "0D", of_step=distance_m("previous", "current")
    )
    legs = (
        tracks.track_runs(points, _is_plausible_step(), distance_flown)
        .filter("row_count > 1")
        .select(
            "icao24",
            "metres",
            (distance_m("first", "last") > F.col("metres") / 2 + 1).alias("is_direct"),
            F.explode(hours).alias("hour"),
            F.expr("first.time_position AS leg_start"),
            F.expr("last.time_position AS leg_end"),
            *_cartesian_columns("first", "start"),
            *_cartesian_columns("last", "end"),
        )
    )
    steps = (
        tracks.track_steps(points)
        .filter(_is_plausible_step())
        .select(
            "icao24",
            period_number("current.time_position", SECONDS_PER_HOUR).alias("hour"),
            F.expr("current.time_position AS time"),
            F.expr("previous.time_position AS previous_time"),
            *_cartesian_columns("previous", "tail"),
            *_cartesian_columns("current", "head"),
        )
    )

    def leg_progress(prefix: str, time_col: str) -> Column:
        """Return a point's progress along its leg as a fractional waypoint index."""
        dot_product = " + ".join(
            f"({prefix}_{i} - start_{i}) * (end_{i} - start_{i})" for i in _AXES
        )
        squared_length = " + ".join(f"pow(end_{i} - start_{i}, 2)" for i in _AXES)
        time_fraction = seconds_between("leg_start", time_col) / seconds_between(
            "leg_start", "leg_end"
        )
        fraction = F.when(
            F.col("is_direct"), F.expr(f"({dot_product}) / ({squared_length})")
        ).otherwise(time_fraction)
        return (WAYPOINTS - 1) * fraction

    def coordinate_sql(waypoint: int, axis: int) -> str:
        if waypoint in (0, WAYPOINTS - 1):
            return f"first({'end' if waypoint else 'start'}_{axis})"
        fraction = f"({waypoint} - behind) / (ahead - behind)"
        interpolated = f"tail_{axis} + (head_{axis} - tail_{axis}) * {fraction}"
        crosses_waypoint = f"behind < {waypoint} AND {waypoint} <= ahead"
        return f"min_by({interpolated}, time) FILTER (WHERE {crosses_waypoint})"

    shape = array_sql(
        coordinate_sql(waypoint, axis)
        for waypoint in range(WAYPOINTS)
        for axis in _AXES
    )
    return (
        _join_steps_to_legs(steps, legs)
        .withColumn("behind", leg_progress("tail", "previous_time"))
        .withColumn("ahead", leg_progress("head", "time"))
        .filter("floor(behind) < floor(ahead)")
        .groupBy("icao24", "leg_start", "metres")
        .agg(F.expr(shape).alias("shape"))
    )


def _mean_shape() -> Column:
    return F.array(
        [F.expr(f"avg(shape[{i}])") for indices in _WAYPOINT_INDICES for i in indices]
    ).alias("shape")


def _max_waypoint_distance(left: str, right: str) -> Column:
    """Return the largest distance in metres between corresponding waypoints of two shapes."""
    squared_dists = (
        " + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in indices)
        for indices in _WAYPOINT_INDICES
    )
    return F.sqrt(F.greatest(*map(F.expr, squared_dists)))


def _neighbour_radius_sql(width_m: float) -> str:
    """Build SQL for the radius within which another leg counts as a neighbour."""
    return f"least({width_m}D, greatest(metres * {_WIDTH_PER_LENGTH}D, {_MIN_WIDTH_M}))"


def _cell_scales(width_m: float) -> list[float]:
    """Return the scales used to size cells: the full width, repeatedly halved down to the minimum."""
    scales = [width_m]
    while scales[-1] / 2 >= _MIN_WIDTH_M:
        scales.append(scales[-1] / 2)
    return scales


def _cell_scale_sql(width_m: float) -> str:
    """Build SQL for the smallest scale that covers a leg's neighbour radius."""
    cases = (
        f"WHEN {_neighbour_radius_sql(width_m)} <= {s}D THEN {s}D"
        for s in reversed(_cell_scales(width_m))
    )
    return f"CASE {' '.join(cases)} END"


def _shape_coordinate_columns(indices: Iterable[int], prefix: str) -> list[str]:
    """Build SQL that selects the given elements of ``shape`` as separate columns."""
    return [f"shape[{i}] AS {prefix}_{i}" for i in indices]


def _assign_grid_cells(legs: DataFrame, width_m: float) -> DataFrame:
    """Assign each ``leg`` to a ``cell`` in every grid at its scale."""
    rng = Random(0)
    indices = (*_START, *_MIDDLE, *_END)

    def grid_sql(grid_id: int, size: float) -> str:
        shifts = {f"shift_{i}": f"{rng.random()}D" for i in indices}
        return struct_sql({"grid": str(grid_id), "size": f"{size}D"} | shifts)

    grids = array_sql(
        grid_sql(grid_id, size) for grid_id, size in enumerate(_GRID_SCALES)
    )
    cell_coords = (f"floor(at_{i} / (size * scale) + shift_{i})" for i in indices)
    return (
        legs.selectExpr(
            "leg",
            f"{_cell_scale_sql(width_m)} AS scale",
            *_shape_coordinate_columns(indices, "at"),
        )
        .selectExpr("*", f"inline({grids})")
        .selectExpr("leg", f"xxhash64(grid, scale, {', '.join(cell_coords)}) AS cell")
    )


def peak_candidates(legs: DataFrame, width_m: float) -> DataFrame:
    """Pair each ``leg`` with the density ``peak`` of each cell it shares, at most one per grid."""
    leg_cells = _assign_grid_cells(legs, width_m)
    cell_counts = broadcast_if_small(
        leg_cells.groupBy("cell").count().filter("count > 1")
    )
    density = F.expr("sum(count - 1) OVER (PARTITION BY leg)")
    shared_cells = checkpointed(
        leg_cells.join(cell_counts, "cell").withColumn("density", density)
    )
    peaks = shared_cells.groupBy("cell").agg(
        F.max(F.struct("density", "leg")).alias("peak")
    )
    candidates = shared_cells.join(broadcast_if_small(peaks), "cell").filter(
        "peak.leg != leg"
    )
    return candidates.select("leg", "peak").distinct()


def _stored(df: DataFrame, scratch: Folder) -> DataFrame:
    """Materialize one iteration to Parquet and read it back, giving Spark accurate size statistics.

    A checkpoint keeps the size estimate, which each self-join squares. After about twenty
    iterations, the planner's big-integer arithmetic takes longer than the tasks themselves.
    """
    path = (scratch / uuid.uuid4().hex).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_chain_leaders(links: DataFrame, scratch: Folder) -> DataFrame:
    """Resolve each ``leg`` in ``links`` to the last ``leader`` in its chain, by pointer jumping."""
    # A leader always outranks its follower, so chains are acyclic. Each iteration halves their length.
    while True:
        next_hops = links.join(links.toDF("leader", "further"), "leader", "left")
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return links
        links = _stored(
            next_hops.selectExpr("leg", "coalesce(further, leader) AS leader"), scratch
        )


def _remap_to_leaders(df: DataFrame, id_col: str, links: DataFrame) -> DataFrame:
    """Replace each leg ID in ``id_col`` with its ``leader`` from ``links``, if it has one."""
    joined = df.join(links.toDF(id_col, "leader"), id_col, "left")
    return joined.withColumn(id_col, F.coalesce("leader", id_col)).drop("leader")


def _assign_bundle_roots(legs: DataFrame, width_m: float, scratch: Folder) -> DataFrame:
    """Add each leg's ``root`` by following density peaks. With none in its radius, it is its own root."""
    peaks = legs.selectExpr("leg AS leader", "shape AS peak_shape")
    links = (
        peak_candidates(legs, width_m)
        .withColumn("leader", F.col("peak.leg"))
        .join(peaks, "leader")
        .join(legs, "leg")
        .filter(
            _max_waypoint_distance("shape", "peak_shape")
            <= F.expr(_neighbour_radius_sql(width_m))
        )
        .groupBy("leg")
        .agg(F.max("peak")["leg"].alias("leader"))
    )
    links = _resolve_chain_leaders(_stored(links, scratch), scratch)
    return checkpointed(
        _remap_to_leaders(legs.withColumn("root", F.col("leg")), "root", links)
    )


def find_neighbouring_bundles(
    legs: DataFrame, width_m: float, max_cell_legs: int = MAX_CELL_LEGS
) -> DataFrame:
    """Pair each ``root`` with the root of every ``other`` bundle that has a leg within its radius.

    At each scale, a leg is indexed in a cell keyed by its endpoints. A root probes every cell at its
    own scale that its radius overlaps. Skewed cells are sharded, with probes replicated to each
    shard. The cell join shuffles only endpoints. Full shapes are compared if both are in range.
    """
    indices = (*_START, *_END)
    cell_coord_cols = [f"side_{i}" for i in indices]
    # The extra metre keeps a leg exactly on the boundary from being lost to floating-point error.
    radius = "(reach + 1)"

    def cell_coord_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / ({_SEARCH_CELL_SCALE} * scale))"

    def within_radius_sql(endpoint: range) -> str:
        squared_dist = " + ".join(
            f"(own_{i} - at_{i}) * (own_{i} - at_{i})" for i in endpoint
        )
        return f"{squared_dist} <= {radius} * {radius}"

    # Below the largest scale, roots are short legs, so only legs whose endpoints are close can match.
    squared_span = " + ".join(f"pow(at_{i} - at_{j}, 2)" for i, j in zip(_START, _END))
    can_match = f"scale = {width_m}D OR sqrt({squared_span}) <= scale * {1 / _WIDTH_PER_LENGTH + 2}D + 1"
    scales = array_sql(f"{scale}D" for scale in _cell_scales(width_m))
    indexed_legs = (
        legs.selectExpr(
            "leg", "root AS other", *_shape_coordinate_columns(indices, "at")
        )
        .selectExpr("*", f"explode({scales}) AS scale")
        .filter(can_match)
        .withColumn(
            "cell",
            F.xxhash64("scale", *(F.expr(cell_coord_sql(f"at_{i}")) for i in indices)),
        )
    )
    roots = legs.filter("leg = root").selectExpr(
        "root",
        "shape",
        f"{_neighbour_radius_sql(width_m)} AS reach",
        f"{_cell_scale_sql(width_m)} AS scale",
    )
    probes = roots.selectExpr(
        "root", "reach", "scale", *_shape_coordinate_columns(indices, "own")
    )
    for name, i in zip(cell_coord_cols, indices):
        cell_range = f"sequence({cell_coord_sql(f'own_{i} - {radius}')}, {cell_coord_sql(f'own_{i} + {radius}')})"
        probes = probes.withColumn(name, F.explode(F.expr(cell_range)))
    probes = probes.withColumn("cell", F.xxhash64("scale", *cell_coord_cols)).drop(
        "scale", *cell_coord_cols
    )

    shard_counts = indexed_legs.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {max_cell_legs}) AS shards")
    )
    skewed_cells = broadcast_if_small(shard_counts.filter("shards > 1"))
    hashed_shard = F.expr("pmod(xxhash64(leg), coalesce(shards, 1))")
    all_shards = F.expr("explode(sequence(0, coalesce(shards, 1) - 1))")
    sharded_legs = indexed_legs.join(skewed_cells, "cell", "left").withColumn(
        "shard", hashed_shard
    )
    replicated_probes = probes.join(skewed_cells, "cell", "left").withColumn(
        "shard", all_shards
    )
    return (
        replicated_probes.join(sharded_legs, ["cell", "shard"])
        .filter(
            f"{within_radius_sql(_START)} AND {within_radius_sql(_END)} AND root != other"
        )
        .select("root", "other", "leg")
        .join(legs.selectExpr("leg", "shape AS other_shape"), "leg")
        .join(roots, "root")
        .filter(_max_waypoint_distance("shape", "other_shape") <= F.col("reach"))
        .select("root", "other")
        .distinct()
    )


def _assign_corridors(legs: DataFrame, width_m: float, scratch: Folder) -> DataFrame:
    """Add each leg's ``corridor`` by iteratively merging neighbouring bundles.

    A ``root`` merges into only one corridor, so an outlier between two busy routes does not bridge
    them. On a tie in size, the root with the larger radius moves, since it may be outside the
    other's radius. Each iteration processes only the corridors that still have a neighbour.
    """
    neighbours = find_neighbouring_bundles(legs, width_m)
    members = legs.selectExpr(
        "root", "leg", "1L AS size", f"{_neighbour_radius_sql(width_m)} AS reach"
    )
    agg_exprs = F.expr("sum(size) AS size"), F.expr(
        "max(reach) FILTER (WHERE leg = root) AS reach"
    )
    merge_history = []
    while True:
        neighbours = _stored(neighbours, scratch)
        roots = neighbours.selectExpr("explode(array(root, other)) AS root")
        bundles = _stored(
            members.join(roots, "root", "semi").groupBy("root").agg(*agg_exprs), scratch
        )
        priorities = bundles.selectExpr(
            "root", "struct(size, -reach, root) AS standing"
        )
        merges = _stored(
            neighbours.join(priorities, "root")
            .join(priorities.toDF("other", "rival"), "other")
            .filter("rival > standing")
            .groupBy(F.col("root").alias("leg"))
            .agg(F.max("rival")["root"].alias("leader")),
            scratch,
        )
        if merges.isEmpty():
            merges = _resolve_chain_leaders(
                union_all([*merge_history, merges]), scratch
            )
            return _remap_to_leaders(
                legs.withColumn("corridor", F.col("root")), "corridor", merges
            )
        merges = _resolve_chain_leaders(merges, scratch)
        merge_history.append(merges)
        members = _remap_to_leaders(
            bundles.withColumn("leg", F.col("root")), "root", merges
        )
        unmerged = neighbours.join(merges.selectExpr("leg AS root"), "root", "anti")
        neighbours = (
            _remap_to_leaders(unmerged, "other", merges)
            .filter("root != other")
            .distinct()
        )


def _rank_by_leg_count(corridors: DataFrame) -> DataFrame:
    """Rank by leg count, sorting only the distinct counts (under sqrt(2 * legs)) on the driver."""
    ranks, num_ranked = [], 0
    for leg_count, num_tied in sorted(
        corridors.groupBy("leg_count").count().collect(), reverse=True
    ):
        ranks.append({"leg_count": leg_count, "traffic_rank": num_ranked + 1})
        num_ranked += num_tied
    ranks = create_local_df(
        corridors.sparkSession, ranks, struct(leg_count=LONG, traffic_rank=LONG)
    )
    return corridors.join(F.broadcast(ranks), "leg_count")


def route_corridors(
    raw: DataFrame, width_km: float = 75.0, min_legs: int = 2
) -> DataFrame:
    """Return corridors of at least ``min_legs`` legs, busiest first, with their centre lines."""
    legs = checkpointed(
        compute_leg_shapes(raw).withColumn("leg", F.xxhash64("icao24", "leg_start"))
    )
    scratch = Folder(raw.sparkSession, scratch_path(raw.sparkSession)).create()
    try:
        corridors = checkpointed(
            _assign_corridors(
                _assign_bundle_roots(legs, width_km * 1000, scratch),
                width_km * 1000,
                scratch,
            )
            .groupBy("corridor")
            .agg(F.count("*").alias("leg_count"), unique_aircraft(), _mean_shape())
            .filter(F.col("leg_count") >= min_legs)
        )
    finally:
        scratch.remove()
    centre_line = [
        from_cartesian(*(f"shape[{i}]" for i in indices))
        for indices in _WAYPOINT_INDICES
    ]
    segment_lengths = (
        distance_m(f"centre_line[{i - 1}]", f"centre_line[{i}]")
        for i in range(1, WAYPOINTS)
    )
    return (
        _rank_by_leg_count(corridors)
        .withColumn("centre_line", F.array(centre_line))
        .withColumn("metres", sum(segment_lengths))
        .select(
            "traffic_rank",
            "leg_count",
            "unique_aircraft",
            F.expr("centre_line[0].longitude AS from_lon"),
            F.expr("centre_line[0].latitude AS from_lat"),
            F.expr(f"centre_line[{WAYPOINTS - 1}].longitude AS to_lon"),
            F.expr(f"centre_line[{WAYPOINTS - 1}].latitude AS to_lat"),
            round_half_up("metres / 1000", 1).alias("length_km"),
            "centre_line",
        )
        .orderBy("traffic_rank", "from_lon", "from_lat")
    )

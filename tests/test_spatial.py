"""Tests for encounters, hotspots and corridors, especially at the antimeridian, poles and cell edges."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators.cleaning import clean
from skytally.operators.corridors import (
    WAYPOINTS,
    find_neighbouring_bundles,
    compute_leg_shapes,
    peak_candidates,
    route_corridors,
)
from skytally.operators.encounters import close_encounters
from skytally.operators.hotspots import congestion_hotspots
from tests.builders import make_df, write_landing_file, make_report
from tests.comparing import assert_results_equal, rows, run_reference_query, values


def wrap_longitude(longitude: float) -> float:
    return (longitude + 180) % 360 - 180


def test_encounters_in_dense_cells_match_brute_force(spark, tmp_path):
    rng = Random(3)
    areas = [
        (180, 0, 0.4),
        (180, 75, 1.5),
        (0, 89.8, 180),
        (0, -89.8, 180),
        (0, 0, 0.4),
    ]
    reports = [
        make_report(
            rng.randrange(200),
            icao24=f"a{rng.randrange(40)}",
            longitude=wrap_longitude(longitude + rng.uniform(-width, width)),
            latitude=max(-90, min(90, latitude + rng.uniform(-0.3, 0.3))),
            baro_altitude=rng.choice([1500.0, 1750.0, 1800.0, 1850.0]),
        )
        for longitude, latitude, width in areas
        for _ in range(400)
    ]
    write_landing_file(tmp_path / "flights_raw.parquet", reports)
    expected = run_reference_query(str(tmp_path), "close_encounters")
    assert expected.num_rows > 500
    assert_results_equal(
        close_encounters(make_df(spark, reports), max_cell_points=7), expected
    )


def test_hotspot_spans_tiles_and_antimeridian(spark):
    # A diagonal chain that crosses longitude 180 and many tiles, and an isolated cell two cells away.
    chain = [((step + 1000) % 1440 - 720, step // 5 - 200) for step in range(2000)]
    isolated_cell = (chain[0][0], chain[0][1] - 2)
    sparse_cells = [(x, 300) for x in range(10)]
    reports = [
        make_report(icao24=f"a{x % 3}", longitude=x / 4 + 0.1, latitude=y / 4 + 0.1)
        for x, y in [*chain, isolated_cell] * 2 + [chain[7]] + sparse_cells
    ]
    assert values(congestion_hotspots(clean(make_df(spark, reports)))) == [
        (*min(chain), 2000, 4001, 3, 3),
        (*isolated_cell, 1, 2, 1, 2),
    ]


def make_flight(
    rng: Random, icao24: str, start: tuple, end: tuple, midpoint_offset: float = 0.0
) -> list[dict]:
    """Build a noisy flight whose midpoint is ``midpoint_offset`` degrees north of the direct line."""
    num_segments = rng.randint(12, 40)
    duration_minutes = rng.uniform(30, 70)
    lon_jitter = rng.uniform(-0.15, 0.15)
    lat_jitter = rng.uniform(-0.15, 0.15)
    departure = rng.uniform(0, 9000)
    return [
        make_report(
            departure + fraction * duration_minutes * 60,
            icao24=icao24,
            longitude=wrap_longitude(
                start[0] + (end[0] - start[0]) * fraction + lon_jitter
            ),
            latitude=start[1]
            + (end[1] - start[1]) * fraction
            + lat_jitter
            + 4 * midpoint_offset * fraction * (1 - fraction),
        )
        for fraction in (index / num_segments for index in range(num_segments + 1))
    ]


def test_corridors_distinguish_direction_and_shape(spark):
    rng = Random(4)
    routes_by_leg_count = {
        9: ((0, 45), (6, 45), 0.0),
        7: ((0, 45), (6, 45), 2.0),
        5: ((6, 45), (0, 45), 0.0),
        4: ((177, 0), (183, 1), 0.0),
        1: ((-100, 30), (-95, 35), 0.0),
    }
    reports = [
        row
        for leg_count, route in routes_by_leg_count.items()
        for i in range(leg_count)
        for row in make_flight(rng, f"{leg_count}-{i}", *route)
    ]
    shared_address = [
        make_report(t, icao24="000001", longitude=t % 2 * 90.0) for t in range(50)
    ]
    edge_cases = [
        make_report(None),
        make_report(on_ground=None),
        make_report(latitude=None),
        *reports[:30],
    ]

    corridors = rows(
        route_corridors(make_df(spark, reports + shared_address + edge_cases))
    )

    ranking = [
        (c["traffic_rank"], c["leg_count"], c["unique_aircraft"]) for c in corridors
    ]
    assert ranking == [(1, 9, 9), (2, 7, 7), (3, 5, 5), (4, 4, 4)]
    for corridor in corridors:
        start, end, midpoint_offset = routes_by_leg_count[corridor["leg_count"]]
        endpoints = [
            corridor[name] for name in ("from_lon", "from_lat", "to_lon", "to_lat")
        ]
        assert endpoints == pytest.approx(
            [*start, wrap_longitude(end[0]), end[1]], abs=0.15
        )
        midpoint = corridor["centre_line"][WAYPOINTS // 2]
        assert midpoint["latitude"] == pytest.approx(
            (start[1] + end[1]) / 2 + midpoint_offset, abs=0.2
        )
    assert corridors[0]["length_km"] == pytest.approx(472, abs=5)


def test_corridors_include_short_routes_and_round_trips(spark):
    def make_route_reports(name: str, positions: list[tuple]) -> list[dict]:
        return [
            make_report(
                240 * i, icao24=f"{name}{n}", longitude=lon + n / 500, latitude=lat
            )
            for n in range(len(name))
            for i, (lon, lat) in enumerate(positions)
        ]

    short_route = [(10.0, 50.0), (10.4, 50.0)]
    round_trip = [(0.0, 0.0), (0.5, 0.0), (0.5, 0.5), (0.0, 0.0)]
    reports = (
        make_route_reports("hop", short_route)
        + make_route_reports("back", short_route[::-1])
        + make_route_reports("round", round_trip)
    )
    corridors = values(
        route_corridors(make_df(spark, reports)), "leg_count", "from_lon", "to_lon"
    )
    expected = [(3, 10, 10.4), (4, 10.4, 10), (5, 0, 0)]
    assert corridors == [pytest.approx(corridor, abs=0.01) for corridor in expected]


def test_dense_route_forms_one_corridor_at_linear_cost(spark):
    def noise_expr(salt: int) -> str:
        return f"pmod(hash(id, {salt}), 1000) / 2500D"

    dense_df = make_df(spark, [make_report()]).selectExpr(
        "*", "explode(sequence(0, 79999)) AS id"
    )
    dense_df = dense_df.withColumns(
        {
            "icao24": F.expr("string(id div 4)"),
            "time_position": F.expr("timestamp_seconds(id % 4 * 600)"),
            "longitude": F.expr(f"id % 4 * 2 + {noise_expr(0)}"),
            "latitude": F.expr(f"45 + {noise_expr(1)}"),
        }
    )
    assert values(route_corridors(dense_df), "leg_count") == [(20_000,)]
    legs = compute_leg_shapes(dense_df).withColumnRenamed("icao24", "leg").cache()
    assert peak_candidates(legs, 75_000.0).count() <= 12 * 20_000


def make_straight_legs(spark, routes: list[tuple]):
    """Build reports for one eastbound leg per (longitude, latitude, length in degrees)."""
    reports = [
        make_report(
            600 * step,
            icao24=f"a{n}",
            longitude=wrap_longitude(lon + lon_span * step / 3),
            latitude=lat,
        )
        for n, (lon, lat, lon_span) in enumerate(routes)
        for step in range(4)
    ]
    return make_df(spark, reports)


def brute_force_pairs_in_range(legs) -> set[tuple]:
    addresses, lengths_m, shapes = zip(
        *legs.select("icao24", "metres", "shape").collect()
    )
    shapes = np.reshape(shapes, (-1, WAYPOINTS, 3))
    distances = np.linalg.norm(shapes[:, None] - shapes, axis=-1).max(axis=-1)
    radii = np.clip(np.array(lengths_m) / 4, 2000, 75_000)
    return {
        (addresses[i], addresses[j])
        for i, j in np.argwhere(distances <= radii[:, None])
        if i != j
    }


def test_sparse_routes_near_dense_routes_match_brute_force(spark):
    routes = [
        (-170.0 + 17 * area, 2.0 * area + offset_in_radii * radius_degrees, length)
        for area in range(20)
        for length, radius_degrees in [(5.0, 0.674), (0.06, 0.018)]
        for offset_in_radii in [0.0] * 12 + [1.1, 2.0, -1.1, -2.0]
    ]
    raw_df = make_straight_legs(spark, routes)
    neighbours = {}
    for leg, neighbour in brute_force_pairs_in_range(compute_leg_shapes(raw_df)):
        neighbours.setdefault(leg, {leg}).add(neighbour)
    expected = sorted(map(len, set(map(frozenset, neighbours.values()))))
    assert expected == [2] * 80 + [12] * 40
    assert (
        sorted(corridor["leg_count"] for corridor in rows(route_corridors(raw_df)))
        == expected
    )


def test_sharded_search_finds_all_legs_within_radius(spark):
    rng = Random(5)
    routes = [
        (
            rng.gauss(lon, length / 6),
            rng.gauss(lat, length / 6),
            length * rng.uniform(1, 1.3),
        )
        for lon, lat in [(179.9, 0), (0, 0), (30, 70)]
        for length in (0.05, 0.15, 0.6, 1.2, 3.0)
        for _ in range(30)
    ]
    legs = compute_leg_shapes(make_straight_legs(spark, routes)).selectExpr(
        "*", "icao24 leg", "icao24 root"
    )
    expected = brute_force_pairs_in_range(legs.cache())
    assert len(expected) > 1000
    assert (
        set(values(find_neighbouring_bundles(legs, 75_000.0, max_cell_legs=7)))
        == expected
    )


def test_legs_sharing_an_address_get_separate_shapes_without_a_join(spark, capsys):
    # Forty legs share one ICAO address in quick succession, and one crosses an hour boundary.
    reports = [
        make_report(
            3000 + 31 * leg + 10 * step, longitude=4.0 * leg + 0.03 * step, latitude=0.0
        )
        for leg in range(40)
        for step in range(3)
    ]
    legs = compute_leg_shapes(make_df(spark, reports))
    legs.explain()
    assert "Join" not in capsys.readouterr().out
    shapes = [leg["shape"] for leg in legs.orderBy("leg_start").collect()]
    x, y, _ = np.reshape(shapes, (-1, 3)).T
    expected = [
        4 * leg + 0.01 * waypoint for leg in range(40) for waypoint in range(WAYPOINTS)
    ]
    assert np.degrees(np.arctan2(y, x)) == pytest.approx(expected, abs=1e-6)


def test_plan_size_estimates_stay_bounded_when_merging_corridors(spark, capsys):
    rng = Random(6)
    routes = [
        (rng.uniform(0, 3), rng.uniform(0, 6), rng.uniform(4, 6)) for _ in range(200)
    ]
    corridors = route_corridors(make_straight_legs(spark, routes), min_legs=1)
    corridors.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert max(map(int, exponents), default=0) < 30
    assert sum(corridor["leg_count"] for corridor in rows(corridors)) == 200

"""Tests that sketches and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest

from skytally.operators import sketches
from skytally.operators.cleaning import clean
from skytally.operators.sampling import stratified_sample
from skytally.queries import health, traffic
from skytally.schemas import FEATURES
from tests.builders import make_df, make_report
from tests.comparing import run_duckdb_sql, rows, run_reference_query, values


@pytest.fixture
def airborne_rows(data_dir) -> list[dict]:
    cleaned = run_reference_query(data_dir, "clean_flights").to_pylist()
    return [
        r
        for r in cleaned
        if r["on_ground"] is False and r["data_quality_flag"] == "VALID"
    ]


def approx_distinct_count(addresses: list[str]):
    return pytest.approx(len(set(addresses)), rel=0.05, abs=3)


def test_distinct_aircraft_with_subtotals(spark, data_dir, airborne_rows):
    groups = defaultdict(list)
    for row in airborne_rows:
        for key in product(
            (row["origin_country"], None), (row["geographic_region"], None)
        ):
            groups[key].append(row["icao24"])
    actual = {
        row[:2]: row[2:]
        for row in values(traffic.approx_unique_aircraft(spark, data_dir))
    }
    assert actual == {
        key: (len(group), approx_distinct_count(group)) for key, group in groups.items()
    }


def test_sketches_stay_accurate_and_compact_at_high_cardinality(spark):
    aircraft_df = make_df(spark, [make_report()]).selectExpr(
        "*", "explode(sequence(1, 200000)) AS number"
    )
    aircraft_df = clean(
        aircraft_df.selectExpr("* EXCEPT (icao24)", "hex(number) AS icao24")
    )
    for (estimate,) in values(
        sketches.approx_unique_aircraft(aircraft_df), "approx_aircraft"
    ):
        assert estimate == pytest.approx(200_000, rel=0.05)
    assert len(sketches.daily_aircraft_sketches(aircraft_df).first().sketch) < 20_000


def test_rolling_count_deduplicates_aircraft(spark, data_dir, airborne_rows):
    daily_addresses = defaultdict(list)
    for row in airborne_rows:
        if row["time_position"]:
            daily_addresses[
                row["geographic_region"], row["time_position"].date()
            ].append(row["icao24"])

    def get_trailing_week_addresses(region, day):
        window_keys = (
            key
            for key in daily_addresses
            if key[0] == region and 0 <= (day - key[1]).days < 7
        )
        return [address for key in window_keys for address in daily_addresses[key]]

    actual = {
        row[:2]: row[2:]
        for row in values(traffic.approx_rolling_aircraft(spark, data_dir))
    }
    assert actual == {
        key: (
            len(group),
            approx_distinct_count(group),
            approx_distinct_count(get_trailing_week_addresses(*key)),
        )
        for key, group in daily_addresses.items()
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, airborne_rows):
    readings = defaultdict(list)
    for row, feature in product(airborne_rows, FEATURES):
        if row[feature] is not None:
            readings[row["altitude_zone"], feature].append(row[feature])
    actual = values(traffic.approx_speed_altitude_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, percentile)
        for key in sorted(readings)
        for percentile in (1, 25, 50, 75, 99)
    ]
    for zone, feature, percentile, count, value in actual:
        sorted_values = sorted(readings[zone, feature])
        assert count == len(sorted_values) and value in sorted_values
        assert 100 * bisect_left(sorted_values, value) <= (percentile + 0.5) * count
        assert 100 * bisect_right(sorted_values, value) >= (percentile - 0.5) * count


def assert_heavy_hitters(actual: list[dict], column: str, column_values: list) -> None:
    counts = Counter(value for value in column_values if value is not None)
    total = counts.total()
    heavy_hitters = {
        row["heavy_value"]: row for row in actual if row["column_name"] == column
    }
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= set(
        heavy_hitters
    )
    for value, row in heavy_hitters.items():
        assert counts[value] >= 0.004 * total and row["total_count"] == total
        assert row["approx_count"] == pytest.approx(counts[value], abs=0.001 * total)


def test_address_and_callsign_heavy_hitters(spark, data_dir):
    actual = rows(health.approx_heavy_addresses(spark, data_dir))
    for column in ("icao24", "callsign"):
        assert_heavy_hitters(
            actual,
            column,
            run_duckdb_sql(data_dir, "FROM flights_raw")[column].to_pylist(),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_value_expr = (
        "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 1000 < 8 THEN 'x' ELSE hex(id) END"
    )
    df = spark.range(0, 200_000, numPartitions=3).selectExpr(
        f"{skewed_value_expr} AS name"
    )
    actual = rows(sketches.approx_heavy_hitters(df, ("name",)))
    assert_heavy_hitters(actual, "name", df.toArrow()["name"].to_pylist())


def test_sample_approximates_distribution_of_each_stratum(
    spark, data_dir, airborne_rows
):
    sample_columns = ("icao24", "time_position", "velocity", "baro_altitude")
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in airborne_rows:
        if None not in (row["velocity"], row["baro_altitude"]):
            strata[row["altitude_zone"], row["speed_category"]].append(
                tuple(map(row.get, sample_columns))
            )
    for zone, category, stratum_size, *sampled_row in values(
        traffic.scatter_sample(spark, data_dir)
    ):
        assert stratum_size == len(strata[zone, category])
        samples[zone, category].append(tuple(sampled_row))
    for key, stratum in strata.items():
        sample = samples[key]
        assert len(sample) == min(200, len(stratum)) and Counter(sample) <= Counter(
            stratum
        )
        for column in (1, 2, 3):
            sample_values, stratum_values = (
                sorted(row[column] for row in group if row[column] is not None)
                for group in (sample, stratum)
            )
            for threshold in stratum_values:
                stratum_cdf = bisect_right(stratum_values, threshold) / len(stratum)
                assert (
                    abs(
                        bisect_right(sample_values, threshold) / len(sample)
                        - stratum_cdf
                    )
                    <= 0.2
                )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "'all' AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )
    sample = values(stratified_sample(df, ["stratum"], 300), "value")
    assert sample.count((-1,)) == pytest.approx(100, abs=30)
    assert (
        values(stratified_sample(df.repartition(7), ["stratum"], 300), "value")
        == sample
    )
    assert values(stratified_sample(df, ["stratum"], 300, seed=1), "value") != sample

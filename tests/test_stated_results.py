"""Check that every query with a DuckDB reference query returns the same result as the reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.queries import all_queries
from skytally.queries.sql import list_sql_queries
from tests.comparing import assert_results_equal, run_reference_query

SORTED_REPORTS = {
    "top_countries",
    "hourly_traffic",
    "region_altitude_traffic",
    "route_congestion",
    "speed_distribution",
    "top_anomalies_stored_model",
}


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, name):
    def assert_matches_reference(data_dir: str) -> None:
        result = all_queries()[name](spark, data_dir)
        assert_results_equal(
            result, run_reference_query(data_dir, name), ordered=name in SORTED_REPORTS
        )

    # Run both datasets concurrently: job scheduling overhead dominates on tables this small.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(assert_matches_reference, sample_dir)
        edge_case_future = pool.submit(assert_matches_reference, awkward_dir)
    sample_future.result()
    edge_case_future.result()

"""Tests for physical plan properties that affect job scalability."""

import re
from unittest.mock import Mock

import pytest

from skytally.operators import frames, polls
from skytally.queries import all_queries
from skytally.queries.inputs import cleaned, read
from skytally.session import scratch_path
from skytally.sources.landed import API_SNAPSHOTS


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(all_queries()["top_countries"](spark, sample_dir))
    pushed_filters, read_schema = re.findall("(?:PushedFilters|ReadSchema): (.*)", plan)
    assert (
        "GreaterThanOrEqual(longitude,-180.0)" in pushed_filters
        and "on_ground" in pushed_filters
    )
    assert read_schema.count(":") == 7
    assert "TakeOrderedAndProject" in plan


def test_decoding_and_cleaning_avoid_python_udfs_and_shuffles(
    spark, sample_dir, plan_of
):
    decode_plan = plan_of(
        polls.loaded_rows(polls.validate_polls(read(spark, sample_dir, API_SNAPSHOTS)))
    )
    assert decode_plan.count("from_json") == 1
    assert not re.search(
        "Exchange|Python", decode_plan + plan_of(cleaned(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "close_encounters",
        "flight_legs",
        "ingestion_lag",
        "position_jumps",
        "scatter_sample",
    ],
)
def test_queries_avoid_cross_joins_single_partitions_and_collect_list(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|collect_list", plan
    )


def test_sample_applies_window_group_limit_before_first_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(all_queries()["scatter_sample"](spark, sample_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_only_aircraft_with_an_emergency_are_shuffled(spark, sample_dir, plan_of):
    plan = plan_of(all_queries()["emergency_squawk_episodes"](spark, sample_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")
    assert operators.count("Exchange") == 3


def test_only_a_small_lookup_is_broadcast(spark, plan_of):
    df = spark.range(10**9)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small_lookup_plan, large_lookup_plan = (
            plan_of(
                df.join(frames.broadcast_if_small(spark.range(size), max_rows=5), "id")
            )
            for size in (5, 6)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (
        "BroadcastHashJoin" in small_lookup_plan
        and "BroadcastHashJoin" not in large_lookup_plan
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch_path(mock_spark).startswith("hdfs:///shared/skytally-")

"""Test time-sliced sequence operators and exact percentiles against plain Python on full groups."""

import math
from itertools import groupby, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.operators import sequences
from skytally.operators.quantiles import exact_percentiles
from skytally.operators.sequences import Measure
from skytally.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from tests.builders import timestamp_at, make_df
from tests.comparing import values

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
keys = st.sampled_from(["a", ""])
readings = st.dictionaries(
    st.tuples(keys, st.integers(0, 99)), st.integers(0, 9), min_size=20
)
slice_lengths = st.sampled_from([1, 7, 30, 3600])


def make_readings_df(spark, levels):
    rows = [
        {"key": key, "time": timestamp_at(time), "level": level}
        for (key, time), level in levels.items()
    ]
    return make_df(spark, rows, struct(key=STRING, time=TIMESTAMP, level=LONG))


def group_readings_by_key(levels):
    for key, entries in groupby(sorted(levels.items()), key=lambda entry: entry[0][0]):
        yield key, [(timestamp_at(time), level) for (_, time), level in entries]


@few_examples
@given(readings, slice_lengths)
def test_steps_pair_consecutive_rows_across_slices_and_gaps(
    spark, levels, slice_seconds
):
    steps_df = sequences.steps(
        make_readings_df(spark, levels), "key", ["time"], slice_seconds
    )
    assert values(steps_df, "key", "previous.time", "current.level") == [
        (key, previous[0], current[1])
        for key, series in group_readings_by_key(levels)
        for previous, current in pairwise(series)
    ]


@few_examples
@given(readings, slice_lengths)
def test_runs_are_independent_of_slice_length(spark, levels, slice_seconds):
    expected = []
    for key, series in group_readings_by_key(levels):
        times, series_levels = zip(*series)
        run_boundaries = [
            i
            for i in range(1, len(series))
            if abs(series_levels[i] - series_levels[i - 1]) > 4
        ]
        for start, end in pairwise([0, *run_boundaries, len(series)]):
            total_change = sum(
                abs(a - b) for a, b in pairwise(series_levels[start:end])
            )
            adjacent_times = ((None, *times)[start], (*times, None)[end])
            expected.append(
                (
                    key,
                    times[start],
                    times[end - 1],
                    *adjacent_times,
                    end - start,
                    total_change,
                )
            )

    level_change = F.expr("abs(current.level - previous.level)")
    measures = [Measure("travel", "sum", "0L", of_step=level_change)]
    runs_df = sequences.find_runs(
        make_readings_df(spark, levels),
        "key",
        ["time"],
        level_change <= 4,
        measures,
        slice_seconds,
    )
    boundary_exprs = (
        f"{field}.time AS {field}" for field in ("first", "last", "before", "after")
    )
    assert (
        values(runs_df.selectExpr("key", *boundary_exprs, "row_count", "travel"))
        == expected
    )


numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False), st.floats(5, 5.001), st.just(-0.0)
)


@few_examples
@given(st.lists(st.tuples(keys, numbers), min_size=30, max_size=250))
def test_percentiles_are_exact(spark, pairs):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, group in groupby(sorted(pairs), key=lambda pair: pair[0]):
        sorted_values = [value for _, value in group]
        ranks = (
            math.ceil(len(sorted_values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected.append((key, *(sorted_values[rank - 1] for rank in ranks)))
    df = make_df(
        spark, [{"key": k, "x": x} for k, x in pairs], struct(key=STRING, x=DOUBLE)
    )
    assert values(exact_percentiles(df, ["key"], "x", percentiles)) == expected

"""Check that stored tables stay consistent under failed, retried and concurrent writes."""

from datetime import date
from shutil import copytree

import pytest
from pyspark.errors import PySparkException

from skytally.operators import frames
from skytally.operators.versions import latest_versions
from skytally.plans.maintenance import compact
from skytally.plans.setup import import_raw, set_up
from skytally.schemas import LONG, RAW, REPORT_KEY, STRING, struct
from skytally.sources.csv_files import read_report, write_report
from skytally.sources.folded import AggregatedTable
from skytally.sources.tables import MergedTable
from skytally.sources.warehouse import Warehouse
from skytally.streaming.running import finish, start
from tests.builders import DAY, make_df, make_report
from tests.comparing import assert_results_equal, rows, values


def test_append_is_idempotent_and_matches_columns_by_name(spark, warehouse):
    reversed_columns = make_df(spark, [make_report()]).select(RAW.names[::-1])
    for load_id in ("first", "first", "second"):
        warehouse.raw.append(reversed_columns, load_id)
    assert rows(warehouse.raw.read()) == [make_report(), make_report()]
    assert rows(warehouse.raw.read("second")) == [make_report()]


def test_null_in_required_column_fails_entire_load(spark, warehouse):
    with pytest.raises(PySparkException, match="Required column origin_country"):
        warehouse.raw.append(
            make_df(spark, [make_report(), make_report(origin_country=None)]), "bad"
        )
    assert warehouse.raw.is_empty() and warehouse.raw.read().isEmpty()
    assert warehouse.raw.folder.glob("v*/_drafts/*") == []


def test_overwrite_is_atomic_and_preserves_reader_snapshots(spark, warehouse):
    set_up(warehouse)
    snapshot_df = warehouse.store("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.store(
            "numbers", spark.range(9).filter("id < 8 OR raise_error('disk full')")
        )
    assert warehouse.dataset("numbers").read().count() == 3
    warehouse.store("numbers", spark.range(5))
    assert (
        snapshot_df.count(),
        spark.table(f"{warehouse.database}.numbers").count(),
    ) == (3, 5)
    assert [folder.name for folder in warehouse.obsolete_folders()] == ["v000000001"]


@pytest.fixture
def fragmented(spark, warehouse):
    set_up(warehouse)
    reports = make_df(
        spark,
        [
            make_report(0),
            make_report(0),
            make_report(DAY),
            make_report(None, icao24=None),
        ],
    )
    for i in range(3):
        import_raw(warehouse, reports, f"load{i}")
    return warehouse.raw.read().toArrow()


def test_compaction_preserves_rows_and_load_ids(spark, warehouse, fragmented):
    assert compact(warehouse, warehouse.raw) == 12
    assert len(warehouse.raw.read().inputFiles()) == 3
    warehouse.raw.append(make_df(spark, [make_report()]), "load1")
    assert_results_equal(warehouse.raw.read(), fragmented)
    assert_results_equal(spark.table(f"{warehouse.database}.flights_raw"), fragmented)
    assert len(spark.table(f"{warehouse.database}.flights_raw").inputFiles()) == 3
    warehouse.raw.append(make_df(spark, [make_report(DAY)]), "later")
    assert (
        warehouse.raw.read_times_of(
            make_df(spark, [make_report(DAY), make_report(None)])
        ).count()
        == 7
    )


def test_streams_and_replays_require_only_current_version(
    spark, warehouse, fragmented, tmp_path
):
    def consume_new_rows(source_warehouse: Warehouse) -> int:
        counts = []
        checkpoint = source_warehouse.checkpoint("follower")
        stream = source_warehouse.raw.stream(checkpoint)
        finish(
            start(
                stream, lambda batch, _: counts.append(batch.count()), checkpoint, None
            )
        )
        return sum(counts)

    assert consume_new_rows(warehouse) == 12
    compact(warehouse, warehouse.raw)
    assert consume_new_rows(warehouse) == 0

    current_version = warehouse.raw.current()
    copytree(
        current_version.path.removeprefix("file:"),
        tmp_path / "kept/flights_raw" / current_version.name,
    )
    warehouse_copy = Warehouse(spark, str(tmp_path / "kept"))
    import_raw(warehouse_copy, make_df(spark, [make_report()]), "load1")
    assert (
        consume_new_rows(warehouse_copy) == 12
        and warehouse_copy.raw.read("load1").count() == 4
    )
    for i in range(2):
        import_raw(warehouse_copy, make_df(spark, [make_report()]), f"new{i}")
        warehouse_copy.raw.compact()
    assert (
        consume_new_rows(warehouse_copy) == 2 and len(warehouse_copy.raw.loads()) == 5
    )


@pytest.mark.parametrize("mishap", ["wrote 1 rows of 12", "received a load"])
def test_compaction_aborts_on_row_count_mismatch_or_concurrent_load(
    warehouse, fragmented, monkeypatch, mishap
):
    original_write = warehouse.raw._write

    def write_with_fault(df, target, **options):
        if mishap == "received a load":
            (warehouse.raw.current() / "load_id=meanwhile").create()
        original_write(df.limit(1 if "wrote" in mishap else 99), target, **options)

    monkeypatch.setattr(warehouse.raw, "_write", write_with_fault)
    with pytest.raises(RuntimeError, match=mishap):
        compact(warehouse, warehouse.raw)
    assert len(warehouse.raw.versions()) == 1
    assert_results_equal(warehouse.raw.read(), fragmented)


@pytest.fixture
def merged(warehouse) -> MergedTable:
    return MergedTable(warehouse.live("reports"), RAW, REPORT_KEY, "time_position")


@pytest.mark.parametrize("broadcast_rows", [99, 0])
def test_merge_rewrites_only_affected_date_partitions(
    spark, merged, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    unchanged = [make_report(0), make_report(DAY + 1)]
    changes = [
        make_report(DAY, stamp=2 * DAY),
        make_report(None, stamp=99),
        make_report(DAY + 2),
    ]
    merged.merge(
        make_df(spark, [*unchanged, make_report(DAY), make_report(None)]), "one"
    )
    for load in (changes, [make_report(5 * DAY)]):
        merged.merge(make_df(spark, load), "two")
    assert_results_equal(merged.read(), make_df(spark, unchanged + changes))
    assert merged.loads() == ["one", "two"]
    assert merged.partitions()[str(date(2024, 1, 1))].parent.name.endswith("one")


def test_writer_deletes_only_its_own_superseded_partitions(spark, warehouse, merged):
    merged.merge(make_df(spark, [make_report(stamp=1)]), "earlier-run")
    writer = MergedTable(merged.folder, RAW, REPORT_KEY, "time_position")
    writer.merge(
        make_df(spark, [make_report(stamp=2), make_report(DAY)]), "partly-current"
    )
    writer.merge(make_df(spark, [make_report(stamp=3)]), "replaced")
    writer.merge(make_df(spark, [make_report(stamp=4)]), "current")
    writer.drop_own_superseded(grace_seconds=3600)
    assert len(warehouse.obsolete_folders()) == 3
    writer.drop_own_superseded(grace_seconds=0)
    assert_results_equal(
        merged.read(), make_df(spark, [make_report(stamp=4), make_report(DAY)])
    )
    assert merged.loads() == ["earlier-run", "partly-current", "current"]
    assert [f.parent.name for f in warehouse.obsolete_folders()] == [
        "v000000001-earlier-run"
    ]


@pytest.fixture
def folded(warehouse) -> AggregatedTable:
    return AggregatedTable(
        warehouse.live("reports"), RAW, latest_versions, "time_position"
    )


def test_late_load_writes_only_its_own_rows(spark, folded):
    unchanged = [make_report(time) for time in (0, *range(DAY + 3, DAY + 500))]
    changes = [
        make_report(DAY, stamp=2 * DAY),
        make_report(None, stamp=99),
        make_report(DAY + 2),
    ]
    folded.add(make_df(spark, [*unchanged, make_report(DAY), make_report(None)]), "one")
    for load in (changes, [make_report(5 * DAY)]):
        folded.add(make_df(spark, load), "two")
    assert_results_equal(folded.read(), make_df(spark, unchanged + changes))
    assert folded.loads() == ["one", "two"]
    assert spark.read.parquet(folded.current().path).count() == len(changes)


def test_small_deltas_are_compacted_without_rewriting_large_delta(spark, warehouse):
    def make_counts_df(*addresses):
        return make_df(
            spark, [{"icao24": address, "n": 1} for address in addresses], schema
        ).coalesce(1)

    schema = struct(icao24=STRING, n=LONG)
    sum_counts = lambda df: frames.aggregate_by_key(df, ["icao24"], n="sum")
    other_addresses = [f"{i * 7919:x}" for i in range(5000)]
    AggregatedTable(warehouse.live("counts"), schema, sum_counts).add(
        make_counts_df("a1", *other_addresses), "large"
    )
    table = AggregatedTable(warehouse.live("counts"), schema, sum_counts)
    table.max_deltas = 2
    for i in range(4):
        table.add(make_counts_df("a1"), f"small{i}")
        assert values(table.read().filter("icao24 = 'a1'"), "n") == [(i + 2,)]
    large_delta, _ = table.deltas()["undated"]
    assert large_delta.parent.name.endswith("large") and warehouse.obsolete_folders()
    table.drop_own_superseded(grace_seconds=0)
    table.add(make_counts_df("a1"), "small3")
    assert (
        values(table.read().groupBy().sum()) == [(5005,)]
        and not warehouse.obsolete_folders()
    )


def test_csv_round_trip_preserves_strings_and_row_order(spark, warehouse):
    texts = [
        "",
        None,
        " a ",
        'Isle, "The"',
        "霧嶺国",
        "two\nlines",
        "a\r\nb",
        "\\N",
        "#",
        '""',
        "\\",
    ]
    schema = struct(text=STRING, number=LONG)
    df = make_df(
        spark, [{"text": text, "number": -n} for n, text in enumerate(texts)], schema
    )
    write_report(df.orderBy("number", ascending=False), warehouse.root / "report")
    reloaded_df = read_report(warehouse.root / "report", schema)
    assert values(reloaded_df, "row_position", "text") == list(
        enumerate(texts, start=1)
    )

"""End-to-end CLI tests that chain commands as a user would run them."""

import json
import os

import pytest

from skytally.cli import main
from skytally.schemas import SNAPSHOT
from tests.builders import write_landing_file, make_poll, record, make_state
from tests.comparing import run_reference_query, values


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        options = ("--warehouse", warehouse.root.path, "--database", warehouse.database)
        main([*options, *map(str, args)])

    return run_command


def test_batch_pipeline_from_import_to_reports_and_anomalies(
    spark, warehouse, awkward_dir, run, capsys
):
    run("setup")
    run("import", f"{awkward_dir}/flights_raw.parquet")
    for command in ("compact", "clean", "report", "detect", "status", "obsolete"):
        run(command)
    stdout = capsys.readouterr().out
    assert "data_cleaning_transform" in stdout and stdout.endswith(
        "flights_raw/v000000001\n"
    )
    cleaned_df = spark.table(f"{warehouse.database}.flights_cleaned")
    assert (
        cleaned_df.count() == run_reference_query(awkward_dir, "cleaning_job").num_rows
    )
    assert spark.table(f"{warehouse.database}.top_anomalies").count() == 50


def test_streaming_pipeline_from_responses_to_live_tables(warehouse, awkward_dir, run):
    snapshots_path = f"{awkward_dir}/api_snapshots.parquet"
    run("produce", "envelope", snapshots_path, "polls", "--catch-up")
    run("consume", "envelope", "polls", "--topic", "--catch-up")
    assert (
        warehouse.raw.read().count()
        == run_reference_query(awkward_dir, "batch_ingest").num_rows
    )
    run("follow", "aircraft_states", "--catch-up")
    with pytest.raises(FileNotFoundError):
        run("alert", "--catch-up")
    run("baseline")
    run("alert", "--threshold", 2, "--catch-up")
    run("daily")
    expected_tables = {
        "aircraft_states",
        "anomaly_alerts",
        "aircraft_summary",
        "latest_reports",
    }
    assert {
        partition.parent.parent.name
        for partition in warehouse.root.glob("live/*/v*/*=*")
    } == expected_tables


def test_json_file_ingestion_is_idempotent(warehouse, run, tmp_path):
    for directory, content in (
        ("responses", {"states": [make_state(0)]}),
        ("archive", [record(1)]),
    ):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "one.json").write_text(json.dumps(content, indent=2))
    run("ingest", tmp_path / "responses", "--json-files")
    run("ingest", tmp_path / "responses", "--json-files")
    run("backfill", tmp_path / "archive", "--json-files")
    assert len(values(warehouse.raw.read())) == 2


def test_json_responses_are_streamed_once_across_restarts(warehouse, run, tmp_path):
    def write_response(name: str, text: str) -> None:
        (tmp_path / "landed files").mkdir(exist_ok=True)
        (tmp_path / "landed files" / f"{name}.json").write_text(text)

    body = json.dumps({"states": [make_state(0)]}, indent=2)
    # The truncated response is synthetic test data.
    for name, text in {"one": body, "same+again": body, "cut": body[:20]}.items():
        write_response(name, text)
    run(
        "run",
        tmp_path / "landed files",
        "--json-files",
        "--stream-minutes",
        0,
        "--max-files",
        2,
    )
    write_response("later", json.dumps({"states": [make_state(1)]}))
    os.utime(tmp_path / "landed files/later.json", (10**9, 10**9))
    run("run", tmp_path / "landed files", "--json-files", "--stream-minutes", 0)
    assert values(warehouse.raw.read(), "ingestion_source") == [("streaming",)] * 3
    assert values(warehouse.rejects.read(), "rejected_payload") == [(body[:20],)]
    run(
        "produce",
        "flat",
        tmp_path / "landed files",
        "flat",
        "--json-files",
        "--catch-up",
    )
    assert warehouse.topic("flat").read().count() == 3


def test_consumed_topic_batches_can_be_safely_deleted(warehouse, run, tmp_path, capsys):
    def publish(*poll_ids: int) -> None:
        for poll_id in poll_ids:
            write_landing_file(
                tmp_path / "polls",
                [make_poll(poll_id, [make_state(poll_id)])],
                SNAPSHOT,
            )
        run(
            "produce",
            "envelope",
            tmp_path / "polls",
            "polls",
            "--catch-up",
            "--max-files",
            1,
        )

    def list_consumed_batches(*consumers: str) -> list[str]:
        capsys.readouterr()
        run("consumed", "polls", *consumers)
        return capsys.readouterr().out.splitlines()

    publish(0, 1)
    first_batch, second_batch = warehouse.topic("polls").folder.glob("batch-*")
    assert list_consumed_batches("envelope") == []
    run("consume", "envelope", "polls", "--topic", "--catch-up")
    assert list_consumed_batches("envelope") == [first_batch.path]
    publish(2, 3)
    assert list_consumed_batches("envelope") == [first_batch.path, second_batch.path]
    assert list_consumed_batches("envelope", "not_started") == []

    first_batch.remove()
    second_batch.remove()
    run("consume", "envelope", "polls", "--topic", "--catch-up")
    assert warehouse.raw.read().count() == warehouse.raw.read().distinct().count() == 4


def test_only_query_command_runs_without_warehouse(spark, awkward_dir, capsys):
    main(["query", "region_counts", awkward_dir])
    assert "EUROPE" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["clean"])

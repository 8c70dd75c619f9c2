"""Command-line interface. Failed jobs raise, so the process exits with a non-zero status."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skytally.behaviour.model import NUM_CLUSTERS
from skytally.behaviour.scoring import prepare_model_input
from skytally.functions.labels import CleaningRules
from skytally.operators.monitoring import activity_log_summary
from skytally.plans import anomalies, full_run, ingest, maintenance, reporting, setup
from skytally.plans.cleaning import DuplicateStrategy, rebuild_cleaned
from skytally.queries import all_queries
from skytally.session import build_session, scratch_path
from skytally.sources import landed
from skytally.sources.warehouse import DEFAULT_DATABASE, Warehouse
from skytally.streaming import consumers, live, producers, running
from skytally.streaming.online_model import (
    HALF_LIFE_HOURS,
    ONLINE_MODEL_TABLE,
    OnlineModel,
)

Args = argparse.Namespace
Job = Callable[[Warehouse, Args], None]

_parser = argparse.ArgumentParser(
    prog="skytally", description="Air-traffic analytics on Spark."
)
_parser.add_argument("--warehouse", help="the shared folder that holds all tables")
_parser.add_argument(
    "--database", default=DEFAULT_DATABASE, help="its name in the SQL catalog"
)
_commands = _parser.add_subparsers(required=True, metavar="command")


def _option(*names: str, **kwargs) -> Callable[[argparse.ArgumentParser], object]:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _command(name: str, *options: Callable) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        parser = _commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        parser.set_defaults(job=job)
        for add_option in options:
            add_option(parser)
        return job

    return register


_SOURCE_OPTION = _option("source", help="a Parquet file or folder")
_JSON_FILES_OPTION = _option(
    "--json-files", action="store_true", help="the source holds .json files"
)
_MAX_FILES_OPTION = _option(
    "--max-files", type=int, help="replaces the usual file limit of a micro-batch"
)
_STREAMING_OPTIONS = (
    _option("--cadence", type=float, help="seconds between micro-batches"),
    _MAX_FILES_OPTION,
    _option(
        "--minutes",
        type=float,
        help="stop after this long, instead of running for ever",
    ),
    _option(
        "--catch-up",
        action="store_true",
        help="stop when everything landed is processed",
    ),
)


def _get_trigger_interval(
    args: Args, default: float = producers.ENVELOPE_CADENCE_SECONDS
) -> float | None:
    return None if args.catch_up else args.cadence or default


def _get_duration_seconds(args: Args) -> float | None:
    return None if args.minutes is None else args.minutes * 60


def _get_rate_limit_options(args: Args) -> dict[str, int]:
    return {"max_files": args.max_files} if args.max_files else {}


def _read_raw_stream(
    warehouse: Warehouse, checkpoint_name: str, args: Args
) -> DataFrame:
    return warehouse.raw.stream(
        warehouse.checkpoint(checkpoint_name), **_get_rate_limit_options(args)
    )


@_command("setup")
def _setup(warehouse: Warehouse, args: Args) -> None:
    """Create the database, raw table and audit table if they do not exist."""
    setup.set_up(warehouse)


@_command("import", _SOURCE_OPTION, _option("--load-id", default="import"))
def _import(warehouse: Warehouse, args: Args) -> None:
    """Import rows from an existing raw table. Idempotent per load id."""
    setup.import_raw(
        warehouse, landed.FLIGHTS_RAW.read(warehouse.spark, args.source), args.load_id
    )


def _read_snapshots(warehouse: Warehouse, args: Args) -> DataFrame:
    read = landed.read_response_files if args.json_files else landed.API_SNAPSHOTS.read
    return read(warehouse.spark, args.source)


@_command("ingest", _SOURCE_OPTION, _JSON_FILES_OPTION)
def _ingest(warehouse: Warehouse, args: Args) -> None:
    """Archive, validate, load and audit new feed responses."""
    ingest.ingest_snapshots(warehouse, _read_snapshots(warehouse, args))


@_command("archive", _SOURCE_OPTION, _JSON_FILES_OPTION)
def _archive(warehouse: Warehouse, args: Args) -> None:
    """Write records from new feed responses to the JSON archive without loading them."""
    ingest.archive_snapshots(warehouse, _read_snapshots(warehouse, args))


@_command("quarantine", _SOURCE_OPTION, _JSON_FILES_OPTION)
def _quarantine(warehouse: Warehouse, args: Args) -> None:
    """Quarantine the responses and states that ingestion skips or rejects."""
    ingest.quarantine_snapshots(warehouse, _read_snapshots(warehouse, args))


@_command("backfill", _SOURCE_OPTION, _JSON_FILES_OPTION)
def _backfill(warehouse: Warehouse, args: Args) -> None:
    """Backfill missing raw table records from archived JSON arrays."""
    read = landed.read_json_files if args.json_files else landed.ARCHIVE_FILES.read
    ingest.backfill_from_archive(warehouse, read(warehouse.spark, args.source))


@_command("merge", _SOURCE_OPTION)
def _merge(warehouse: Warehouse, args: Args) -> None:
    """Append flight reports from queued envelopes, skipping those already in the raw table."""
    ingest.merge_envelopes(
        warehouse, landed.ENVELOPE_MESSAGES.read(warehouse.spark, args.source)
    )


@_command("recover", _option("snapshots"), _option("envelopes"))
def _recover(warehouse: Warehouse, args: Args) -> None:
    """Append the valid records from polls and envelopes rejected because of an invalid record."""
    snapshots = landed.API_SNAPSHOTS.read(warehouse.spark, args.snapshots)
    messages = landed.ENVELOPE_MESSAGES.read(warehouse.spark, args.envelopes)
    ingest.recover_records(warehouse, snapshots, messages)


_PRODUCERS = {
    "envelope": (producers.produce_envelopes, producers.ENVELOPE_CADENCE_SECONDS),
    "flat": (producers.produce_flat_messages, producers.FLAT_CADENCE_SECONDS),
}


@_command(
    "produce",
    _option("format", choices=_PRODUCERS),
    _SOURCE_OPTION,
    _option("topic"),
    _JSON_FILES_OPTION,
    *_STREAMING_OPTIONS,
)
def _produce(warehouse: Warehouse, args: Args) -> None:
    """Publish feed responses to a topic as they arrive."""
    produce, default_interval = _PRODUCERS[args.format]
    read_stream = (
        landed.stream_response_files if args.json_files else landed.API_SNAPSHOTS.stream
    )
    snapshots = read_stream(
        warehouse.spark, args.source, **_get_rate_limit_options(args)
    )
    topic = warehouse.topic(args.topic)
    checkpoint = warehouse.checkpoint(f"{args.format}_to_{args.topic}")
    query = produce(
        snapshots,
        topic,
        checkpoint,
        _get_trigger_interval(args, default_interval),
        warehouse.rejects,
    )
    running.finish(query, _get_duration_seconds(args))


_CONSUMERS = {
    "envelope": consumers.EnvelopeSubscriber,
    "flat": consumers.FlatLoader,
    "mixed": consumers.TopicRouter,
}


@_command(
    "consume",
    _option("format", choices=_CONSUMERS),
    _SOURCE_OPTION,
    _option(
        "--topic",
        action="store_true",
        help="the source names a topic of this warehouse",
    ),
    _option(
        "--drop-repeats",
        action="store_true",
        help="store only the first arrival of a report",
    ),
    _option("--name", help="tells apart several consumers of one format"),
    *_STREAMING_OPTIONS,
)
def _consume(warehouse: Warehouse, args: Args) -> None:
    """Load queued messages into the raw table."""
    spark = warehouse.spark
    consumer = _CONSUMERS[args.format](warehouse, args.drop_repeats, args.name)
    if args.topic:
        topic = warehouse.topic(args.source)
        messages = topic.subscribe(**_get_rate_limit_options(args))
        source_path = topic.folder.create().path
    else:
        source_path = args.source
        messages = landed.ENVELOPE_MESSAGES.stream(
            spark, source_path, **_get_rate_limit_options(args)
        )
    consumer.run(messages, _get_trigger_interval(args), _get_duration_seconds(args))
    pending_count = running.count_pending_files(
        landed.list_files(spark, source_path), consumer.checkpoint
    )
    print(f"{pending_count} files left")


_LIVE_TABLES = {
    "aircraft_states": (live.aircraft_states, landed.FLIGHTS_RAW),
    "region_windows": (live.region_windows, landed.FLIGHTS_RAW),
    "flight_sessions": (live.flight_sessions, landed.FLIGHTS_RAW),
    "producer_counters": (live.producer_counters, landed.API_SNAPSHOTS),
    "first_arrivals": (live.first_arrivals, landed.ENVELOPE_MESSAGES),
    "latest_flat_reports": (live.latest_flat_reports, landed.FLAT_MESSAGES),
    "path_matches": (live.path_matches, landed.ENVELOPE_MESSAGES, landed.FLAT_MESSAGES),
}


@_command(
    "follow",
    _option("table", choices=_LIVE_TABLES),
    _option(
        "sources",
        nargs="*",
        help="its landing folders, by default the warehouse's raw table",
    ),
    *_STREAMING_OPTIONS,
)
def _update_live_table(warehouse: Warehouse, args: Args) -> None:
    """Incrementally update a live table as new data arrives."""
    build_table, *input_tables = _LIVE_TABLES[args.table]
    if input_tables == [landed.FLIGHTS_RAW] and not args.sources:
        streams = [_read_raw_stream(warehouse, args.table, args)]
    elif len(args.sources) == len(input_tables):
        sources = zip(input_tables, args.sources)
        rate_limit_options = _get_rate_limit_options(args)
        streams = [
            table.stream(warehouse.spark, path, **rate_limit_options)
            for table, path in sources
        ]
    else:
        _parser.error(
            f"{args.table} reads {' and '.join(table.name for table in input_tables)}"
        )
    running.finish(
        build_table(warehouse, *streams).start(_get_trigger_interval(args)),
        _get_duration_seconds(args),
    )


@_command(
    "alert",
    _option("--threshold", type=float, default=live.ALERT_THRESHOLD),
    *_STREAMING_OPTIONS,
)
def _alert(warehouse: Warehouse, args: Args) -> None:
    """Score new raw rows with the saved model and write anomalies to the alerts table."""
    model = anomalies.stored_model(warehouse)
    raw_stream = _read_raw_stream(warehouse, "anomaly_alerts", args)
    alerts = live.anomaly_alerts(warehouse, raw_stream, model, args.threshold)
    running.finish(
        alerts.start(_get_trigger_interval(args)), _get_duration_seconds(args)
    )


@_command(
    "learn",
    _option("--half-life-hours", type=float, default=HALF_LIFE_HOURS),
    *_STREAMING_OPTIONS,
)
def _update_model_online(warehouse: Warehouse, args: Args) -> None:
    """Update a copy of the behaviour model from new raw rows, decaying the weight of older rows."""
    initial_model = anomalies.stored_model(warehouse)
    raw_stream = _read_raw_stream(warehouse, ONLINE_MODEL_TABLE, args)
    model = OnlineModel(warehouse, raw_stream, initial_model, args.half_life_hours)
    running.finish(
        model.start(_get_trigger_interval(args)), _get_duration_seconds(args)
    )


@_command(
    "clean",
    _option(
        "--rules",
        choices=[rules.value for rules in CleaningRules],
        default=CleaningRules.JOB.value,
    ),
    _option(
        "--repeats",
        choices=[strategy.value for strategy in DuplicateStrategy],
        default=DuplicateStrategy.REFRESH.value,
    ),
)
def _clean(warehouse: Warehouse, args: Args) -> None:
    """Rebuild the cleaned table from the raw table."""
    rebuild_cleaned(
        warehouse,
        rules=CleaningRules(args.rules),
        repeats=DuplicateStrategy(args.repeats),
    )


@_command("daily")
def _run_daily_merge(warehouse: Warehouse, args: Args) -> None:
    """Merge the raw table's new loads into the latest reports and the aircraft summary."""
    maintenance.clean_daily_loads(warehouse)
    maintenance.summarize_daily_loads(warehouse)


@_command("report")
def _report(warehouse: Warehouse, args: Args) -> None:
    """Export the congestion reports as CSV and refresh the dashboard datasets."""
    reporting.export_congestion_reports(warehouse)
    reporting.refresh_dashboard(warehouse)
    print(warehouse.export(reporting.CONGESTION_EXPORT).current().path)


@_command(
    "detect",
    _option("--clusters", type=int, default=NUM_CLUSTERS),
    _option(
        "--warm-start", action="store_true", help="train on from the stored centres"
    ),
    _option(
        "--by-region",
        action="store_true",
        help="also score each region by its own model",
    ),
)
def _detect_anomalies(warehouse: Warehouse, args: Args) -> None:
    """Train the behaviour model on the cleaned table and save the detected anomalies."""
    results = anomalies.detect_anomalies(warehouse, args.clusters, args.warm_start)
    model_input = prepare_model_input(warehouse.cleaned.read())
    anomalies.refresh_cluster_scatter(warehouse, model_input)
    if args.by_region:
        anomalies.train_regional_models(warehouse, model_input)
        anomalies.refresh_regional_anomalies(warehouse, model_input)
    results.cluster_summary.drop("center").show()


@_command("baseline")
def _save_baseline_model(warehouse: Warehouse, args: Args) -> None:
    """Save the built-in flight-phase model so reports can be scored before any training."""
    anomalies.install_model(warehouse)


@_command("status")
def _show_status(warehouse: Warehouse, args: Args) -> None:
    """Show outcomes, record counts and errors per job for the latest days in the audit log."""
    summary = activity_log_summary(warehouse.audit.read())
    summary.orderBy(["log_date", "job_name"], ascending=[False, True]).show(truncate=60)


@_command("compact")
def _compact(warehouse: Warehouse, args: Args) -> None:
    """Compact the append-only tables into fewer files. Pause the loaders first."""
    for table in warehouse.appended_tables():
        if not table.is_empty():
            maintenance.compact(warehouse, table)


@_command("obsolete")
def _list_obsolete_folders(warehouse: Warehouse, args: Args) -> None:
    """List the superseded folders that a retention policy may remove."""
    for folder in warehouse.obsolete_folders():
        print(folder.path)


@_command(
    "consumed",
    _option("topic"),
    _option(
        "consumers", nargs="+", help="the names of all consumers that read the topic"
    ),
)
def _list_consumed_batches(warehouse: Warehouse, args: Args) -> None:
    """List the fully consumed batches of a topic that a retention policy may remove."""
    checkpoints = [warehouse.checkpoint(name) for name in args.consumers]
    for batch in consumers.consumed_batches(warehouse.topic(args.topic), checkpoints):
        print(batch.path)


@_command(
    "run",
    _SOURCE_OPTION,
    _option("--stream-minutes", type=float, default=full_run.DEFAULT_STREAM_MINUTES),
    _option("--skip-streaming", action="store_true"),
    _option("--skip-setup", action="store_true"),
    _MAX_FILES_OPTION,
    _JSON_FILES_OPTION,
)
def _run(warehouse: Warehouse, args: Args) -> None:
    """Run setup, batch poll ingestion, time-limited streaming of the other polls, and cleaning."""
    full_run.run_all(
        warehouse,
        args.source,
        args.stream_minutes,
        args.skip_streaming,
        args.skip_setup,
        args.max_files,
        args.json_files,
    )


@_command(
    "query",
    _option(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    ),
    _option("data_dir", help="a folder that holds the landed tables as <name>.parquet"),
    _option(
        "--output",
        help="a new folder for the whole result, instead of showing its start",
    ),
)
def _query(warehouse: Warehouse, args: Args) -> None:
    """Run a named query on a folder of landing tables."""
    result = all_queries()[args.name](warehouse.spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    if args.warehouse is None and args.job is not _query:
        _parser.error("this command needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    spark = build_session()
    args.job(
        Warehouse(spark, args.warehouse or scratch_path(spark), args.database), args
    )

"""Batch ingestion of landed responses, queues and archives into the raw table."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.archives import summarize_archive
from skytally.operators.summaries import load_path_contributions
from skytally.plans import ingest, setup
from skytally.plans.full_run import run_all
from skytally.queries.inputs import (
    create_empty_warehouse,
    read,
    stream,
    create_warehouse_with_raw,
)
from skytally.schemas import LABELLED
from skytally.sources.landed import (
    API_SNAPSHOTS,
    ARCHIVE_FILES,
    ENVELOPE_MESSAGES,
    FLAT_MESSAGES,
)
from skytally.streaming.consumers import EnvelopeSubscriber, FlatLoader
from skytally.streaming.running import finish


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on existing data and return the columns and row counts of both tables."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    setup.set_up(warehouse)
    setup.set_up(warehouse)
    return setup.describe_tables(warehouse)


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed API responses and return the raw table."""
    warehouse = create_empty_warehouse(spark)
    ingest.ingest_snapshots(warehouse, read(spark, data_dir, API_SNAPSHOTS))
    return warehouse.raw.read()


def batch_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch load and return the audit entry for each poll."""
    warehouse = create_empty_warehouse(spark)
    ingest.ingest_snapshots(warehouse, read(spark, data_dir, API_SNAPSHOTS))
    return warehouse.audit_trail("poll_id")


def archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON archive and return per-poll counts from the written files."""
    warehouse = create_empty_warehouse(spark)
    ingest.archive_snapshots(warehouse, read(spark, data_dir, API_SNAPSHOTS))
    return summarize_archive(warehouse.archive.read())


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the archive and return the restored records."""
    files = read(spark, data_dir, ARCHIVE_FILES)
    return ingest.backfill_from_archive(
        create_warehouse_with_raw(spark, data_dir), files
    )


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response and state that ingestion skips or rejects, with the reason."""
    snapshots = read(spark, data_dir, API_SNAPSHOTS)
    return ingest.quarantine_snapshots(create_empty_warehouse(spark), snapshots).drop(
        "content"
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append queued flights that are missing from the raw table and return the inserted rows."""
    deliveries = read(spark, data_dir, ENVELOPE_MESSAGES)
    return ingest.merge_envelopes(
        create_warehouse_with_raw(spark, data_dir), deliveries
    )


def rejected_records_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid records from polls and envelopes rejected because of an invalid record."""
    inputs = (
        read(spark, data_dir, table) for table in (API_SNAPSHOTS, ENVELOPE_MESSAGES)
    )
    return ingest.recover_records(create_empty_warehouse(spark), *inputs)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the stored, batch, envelope and flat sources add to a shared raw table."""
    warehouse = create_empty_warehouse(spark)
    queues = {EnvelopeSubscriber: ENVELOPE_MESSAGES, FlatLoader: FLAT_MESSAGES}
    with ExitStack() as stack:
        for consumer_cls, queue in queues.items():
            stack.callback(
                finish, consumer_cls(warehouse).start(stream(spark, data_dir, queue))
            )
        setup.import_raw(warehouse, read(spark, data_dir), load_id="stored")
        ingest.ingest_snapshots(warehouse, read(spark, data_dir, API_SNAPSHOTS))
    # A load ID is prefixed with the name of the job that wrote the load.
    raw_df = warehouse.raw.scan().withColumn(
        "load_path", F.substring_index("load_id", "-", 1)
    )
    load_paths = ("stored", ingest.BATCH_LOAD, EnvelopeSubscriber.name, FlatLoader.name)
    return load_path_contributions(raw_df, load_paths)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, batch load, streaming and cleaning on all inputs and return the cleaned table."""
    warehouse = create_warehouse_with_raw(spark, data_dir)
    run_all(warehouse, API_SNAPSHOTS.path_in(data_dir), stream_minutes=0)
    return warehouse.cleaned.read(LABELLED)

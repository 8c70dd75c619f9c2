"""Batch jobs that ingest reports into the raw table. Each job is safe to rerun."""

import logging
import uuid

from pyspark.sql import DataFrame

from skytally.operators import archives, messages, polls, recovery, versions
from skytally.operators.frames import cached, spread
from skytally.plans.audit import failure_logged
from skytally.sources.warehouse import Warehouse

BATCH_LOAD = "batch"

_MAX_UNSHUFFLED_TASKS = 256

_log = logging.getLogger(__name__)


def _generate_load_id(load_type: str) -> str:
    return f"{load_type}-{uuid.uuid4().hex}"


def _commit_prepared_loads(warehouse: Warehouse) -> None:
    """Commit staged writes for loads already in the raw table, including from interrupted runs."""
    for table in (warehouse.recovered, warehouse.faulty, warehouse.audit):
        for load_id in filter(warehouse.raw.has, table.prepared()):
            table.commit(load_id)


def _get_unprocessed_polls(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataFrame | None:
    """Commit entries left by interrupted runs, then return the polls with no audit entry."""
    _commit_prepared_loads(warehouse)
    if warehouse.audit.is_empty():
        return snapshots
    return polls.filter_new_polls(
        snapshots, warehouse.audit.read().filter(f"pipeline = '{polls.BATCH_JOB}'")
    )


def ingest_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Archive, validate, load and audit the feed responses that have not been processed yet.

    The audit table tracks progress. Entries are staged before the raw append and committed after
    it, so they never refer to missing rows, and a crash cannot leave stored rows unaudited.
    Archiving parses the response bodies separately, which is cheaper than converting parsed values.
    """
    try:
        archive_snapshots(warehouse, snapshots)
    except Exception:
        _log.exception(
            "Loading without an archive. The next run archives these polls too"
        )
    load_id = _generate_load_id(BATCH_LOAD)
    with failure_logged(warehouse, polls.BATCH_JOB):
        new_polls = _get_unprocessed_polls(
            warehouse, spread(snapshots, polls.POLL_ORDER)
        )
        if new_polls is None:
            return
        with cached(polls.validate_polls(new_polls)) as validated_polls:
            warehouse.audit.prepare(polls.build_audit_entries(validated_polls), load_id)
            should_rebalance = (
                validated_polls.rdd.getNumPartitions() > _MAX_UNSHUFFLED_TASKS
            )
            warehouse.raw.append(
                polls.loaded_rows(validated_polls), load_id, rebalance=should_rebalance
            )
            warehouse.audit.commit(load_id)


def archive_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Write archive records for the polls that have not been archived yet."""
    unarchived = warehouse.archive.missing(spread(snapshots, polls.POLL_ORDER))
    if unarchived is not None:
        warehouse.archive.add(unarchived, polls.build_archive_records(unarchived))


def quarantine_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Quarantine every response and state that ingestion skips or rejects, for later repair."""
    return warehouse.store(
        "snapshot_quarantine", polls.find_rejected_content(spread(snapshots))
    )


def merge_envelopes(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Append queued flight reports that are not yet in the raw table, and return those rows."""
    load_id = _generate_load_id("merge")
    with cached(
        messages.extract_raw_rows(messages.unpack_envelopes(spread(deliveries)))
    ) as candidates:
        existing = warehouse.raw.read_times_of(candidates)
        warehouse.raw.append(versions.first_arrivals(candidates, existing), load_id)
    return warehouse.raw.read(load_id)


def backfill_from_archive(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append archived records that are missing from the raw table, and return those rows.

    Files that cannot be loaded are listed, with the reason, in ``skipped_archive_files``.
    """
    load_id = _generate_load_id("backfill")
    with cached(archives.validate_archive_files(spread(files))) as validated_files:
        skipped_files = validated_files.filter("error IS NOT NULL").selectExpr(
            "object_path", "error AS reason"
        )
        warehouse.store("skipped_archive_files", skipped_files)
        archived = archives.extract_restorable_rows(validated_files)
        existing = warehouse.raw.read_times_of(archived)
        warehouse.raw.append(
            versions.find_missing_versions(archived, existing), load_id
        )
    return warehouse.raw.read(load_id)


def recover_records(
    warehouse: Warehouse, snapshots: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Append valid records from rejected polls and envelopes, and return them with their source.

    Invalid records go to ``faulty_records``. As in a batch load, the audit table tracks progress,
    and the append to the raw table is the run's commit point.
    """
    load_id = _generate_load_id("recovery")
    with failure_logged(warehouse, recovery.RECOVERY_JOB):
        _commit_prepared_loads(warehouse)
        unrecovered_loads = recovery.find_unrecovered_loads(
            spread(snapshots), spread(deliveries), warehouse.audit.read()
        )
        with cached(unrecovered_loads) as rejected_loads:
            records = recovery.explode_records(rejected_loads)
            valid_records = records.filter("reason IS NULL")
            warehouse.audit.prepare(recovery.audit_entries(rejected_loads), load_id)
            warehouse.faulty.prepare(records.filter("reason IS NOT NULL"), load_id)
            warehouse.recovered.prepare(valid_records, load_id)
            warehouse.raw.append(valid_records, load_id)
        _commit_prepared_loads(warehouse)
    return warehouse.recovered.read(load_id)

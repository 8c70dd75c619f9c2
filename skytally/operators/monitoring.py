"""Ingestion monitoring: outages, lag, redeliveries and audit log reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import clock
from skytally.functions.documents import parse_json_sql
from skytally.functions.measures import total
from skytally.functions.sql_text import case_when_sql, struct_sql
from skytally.operators import sequences
from skytally.operators.cleaning import filter_timestamped
from skytally.operators.frames import with_value
from skytally.operators.messages import DELIVERY_ORDER, SUBSCRIBER_JOB
from skytally.operators.polls import BATCH_JOB, POLL_ORDER, with_failed_flag
from skytally.operators.quantiles import exact_percentiles

# Consecutive failures after which the envelope poller stops and the flat poller pauses.
STOP_AFTER_FAILURES = 5
PAUSE_AFTER_FAILURES = 10

LATE_AFTER_SECONDS = 600

_SOURCE_BY_JOB = {BATCH_JOB: "batch", SUBSCRIBER_JOB: "streaming"}


def lag_seconds() -> Column:
    """Return the seconds from event time to ingestion. Clock skew can make this negative."""
    return clock.seconds_between("time_position", "ingestion_timestamp")


def activity_log_summary(audit_log: DataFrame) -> DataFrame:
    """Summarise statuses, records written, last success and most frequent error per day and job."""
    is_success = "status = 'SUCCESS'"
    top_error_sql = "min(if(error IS NULL, NULL, struct(-entries, error)))"
    return (
        audit_log.groupBy(
            clock.utc_date("execution_timestamp").alias("log_date"),
            F.expr("pipeline AS job_name"),
            "status",
            F.expr("if(status = 'FAILED', error_message, NULL) AS error"),
        )
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(record_count) AS records"),
            F.expr("max(execution_timestamp) AS latest"),
        )
        .groupBy("log_date", "job_name")
        .agg(
            total("entries").alias("entry_count"),
            total("entries", where=is_success).alias("success_count"),
            total("entries", where="status = 'WARNING'").alias("warning_count"),
            total("entries", where="status = 'FAILED'").alias("failed_count"),
            total("records", where=is_success).alias("records_written"),
            F.expr(f"max(latest) FILTER (WHERE {is_success}) AS last_success"),
            F.expr(f"{top_error_sql}.error AS top_error"),
        )
    )


def audit_reconciliation(raw: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Reconcile raw table row counts with the audit log, per hour and source."""
    source_sql = case_when_sql(
        (f"pipeline = '{job}'", source) for job, source in _SOURCE_BY_JOB.items()
    )
    raw_rows = raw.selectExpr(
        "ingestion_timestamp AS time", "ingestion_source", "true AS is_raw"
    )
    log_entries = audit_log.filter(
        f"status = 'SUCCESS' AND {source_sql} IS NOT NULL"
    ).selectExpr(
        "execution_timestamp AS time",
        f"{source_sql} AS ingestion_source",
        "false AS is_raw",
        "record_count",
    )
    return (
        raw_rows.unionByName(log_entries, allowMissingColumns=True)
        .groupBy(
            clock.period_start("time", clock.SECONDS_PER_HOUR).alias("hour_start"),
            "ingestion_source",
        )
        .agg(
            F.expr("count_if(is_raw) AS raw_rows"),
            F.expr("count_if(NOT is_raw) AS log_entries"),
            total("record_count").alias("logged_rows"),
        )
        .withColumn("unlogged_rows", F.expr("raw_rows - logged_rows"))
    )


def poll_outages(snapshots: DataFrame) -> DataFrame:
    """Find streaks of failed polls in each collection run, with their recovery times.

    A run often lasts less than an hour, so polls are partitioned into one-minute slices.
    """
    polls = with_failed_flag(snapshots).select("run_id", *POLL_ORDER, "failed")
    same_outcome = F.expr("previous.failed = current.failed")
    return (
        sequences.find_runs(polls, "run_id", POLL_ORDER, same_outcome, slice_seconds=60)
        .filter("first.failed")
        .selectExpr(
            "run_id",
            "first.poll_id AS first_poll_id",
            "first.fetched_at AS started_at",
            "last.fetched_at AS last_failed_at",
            "row_count AS failed_polls",
            "after.fetched_at AS recovered_at",
            f"row_count >= {STOP_AFTER_FAILURES} AS reached_stop_limit",
            f"row_count >= {PAUSE_AFTER_FAILURES} AS reached_pause_limit",
        )
    )


def ingestion_lag(raw: DataFrame) -> DataFrame:
    """Compute exact p50, p99 and max lag, plus late and future row counts, per day and source."""
    keys = ["ingestion_date", "ingestion_source"]
    lags = filter_timestamped(raw).select(
        clock.utc_date("ingestion_timestamp").alias("ingestion_date"),
        "ingestion_source",
        lag_seconds().alias("lag"),
    )
    percentiles = {"p50_seconds": 50, "p99_seconds": 99}
    lag_stats = lags.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("max(lag) AS max_seconds"),
        F.expr(f"count_if(lag > {LATE_AFTER_SECONDS}) AS late_count"),
        F.expr("count_if(lag < 0) AS future_count"),
    )
    return lag_stats.join(
        exact_percentiles(lags, keys, "lag", percentiles), keys
    ).select(
        *keys, "row_count", *percentiles, "max_seconds", "late_count", "future_count"
    )


def envelope_delivery_check(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per message and check that the first delivery's flight counts match."""
    # Only the number of flights is needed, so skip parsing their fields.
    envelope_schema = "struct<metadata: variant, flights: array<struct<>>>"
    declared_count_sql = (
        "try_variant_get(envelope.metadata, '$.flight_count', 'string')"
    )
    count_exprs = {
        "actual_count": "bigint(array_size(envelope.flights))",
        "declared_count": f"try_cast({declared_count_sql} AS long)",
        "attribute_count": "try_cast(attributes.flight_count AS long)",
    }
    counts_match = "actual_count = declared_count AND declared_count = attribute_count"
    return (
        with_value(deliveries, "envelope", parse_json_sql("payload", envelope_schema))
        .groupBy("message_id")
        .agg(
            F.expr("count(*) AS delivery_count"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
            F.expr(
                f"min_by({struct_sql(count_exprs)}, {struct_sql(DELIVERY_ORDER)}) AS counts"
            ),
        )
        .selectExpr("* EXCEPT (counts)", "counts.*")
        .withColumn("is_consistent", F.expr(f"({counts_match}) IS TRUE"))
    )

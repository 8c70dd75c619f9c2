"""Record-level recovery of loads that were rejected in full because of an invalid record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.sql_text import struct_sql
from skytally.operators import messages, polls

RECOVERY_JOB = "record_recovery"

_HAS_INVALID_RECORD = "exists(judged, record -> record.reason IS NOT NULL)"


def find_unrecovered_loads(
    snapshots: DataFrame, deliveries: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return the rejected polls and messages that have no recovery entry in ``audit_log``.

    ``judged`` holds the per-record validation results. Only the first rejected delivery of each
    message is used, and only rejected loads are shuffled.
    """
    recovered = audit_log.filter(F.col("pipeline") == RECOVERY_JOB)
    rejected_polls = (
        polls.validate_poll_records(snapshots)
        .filter(_HAS_INVALID_RECORD)
        .selectExpr("*", "'api_snapshots' AS source_table", "poll_id AS source_id")
    )
    first_delivery_sql = f"min_by(struct(delivery_id, judged), {struct_sql(messages.DELIVERY_ORDER)}) AS first"
    rejected_messages = (
        messages.validate_envelope_records(deliveries)
        .filter(_HAS_INVALID_RECORD)
        .groupBy("message_id")
        .agg(F.expr(first_delivery_sql))
        .select("message_id", "first.*")
        .selectExpr(
            "*", "'envelope_messages' AS source_table", "delivery_id AS source_id"
        )
    )
    join_key = F.struct("poll_id", "message_id").alias("load")
    rejected_loads = rejected_polls.unionByName(
        rejected_messages, allowMissingColumns=True
    )
    joined = rejected_loads.select("*", join_key).join(
        recovered.select(join_key, "status"), "load", "left"
    )
    return joined.filter("status IS NULL").drop("load", "status")


def explode_records(rejected_loads: DataFrame) -> DataFrame:
    """Return one row per record with its source, raw columns and rejection ``reason``, if any."""
    exploded = rejected_loads.selectExpr("source_table", "source_id", "inline(judged)")
    return exploded.select(
        "source_table", "source_id", "record_index", "row.*", "reason"
    )


def audit_entries(rejected_loads: DataFrame) -> DataFrame:
    """Build one audit entry per load, with the number of records recovered."""
    return rejected_loads.selectExpr(
        "poll_id",
        "delivery_id",
        "message_id",
        "current_timestamp() AS execution_timestamp",
        f"'{RECOVERY_JOB}' AS pipeline",
        "size(filter(judged, record -> record.reason IS NULL)) AS record_count",
        "'SUCCESS' AS status",
    )

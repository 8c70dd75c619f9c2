"""Tables maintained incrementally by streaming queries.

Reports can arrive days late and must not be dropped, so these queries use no watermarks. For
moderate key cardinality (runs, aircraft, windows), Spark's state store holds the running aggregate
and its updates are upserted into the table. With one key per report or flight, state would grow
without bound, so the table holds it instead: each micro-batch appends only its own pre-aggregated
rows, which are merged on read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.behaviour.model import Model
from skytally.behaviour.scoring import prepare_model_input, score
from skytally.functions.clock import seconds_between
from skytally.functions.labels import congestion_level
from skytally.functions.measures import flight_count
from skytally.functions.sql_text import case_when_sql
from skytally.operators import messages, sessions
from skytally.operators.cleaning import (
    filter_airborne,
    clean,
    filter_timestamped,
    filter_valid_reports,
    with_processed_at,
)
from skytally.operators.dashboard import latest_aircraft_states
from skytally.operators.frames import (
    cached,
    aggregate_by_key,
    repartition_by_cores,
    spread,
)
from skytally.operators.monitoring import LATE_AFTER_SECONDS, lag_seconds
from skytally.operators.tracks import MAX_GAP_SECONDS
from skytally.operators.versions import earliest_arrivals, latest_labelled
from skytally.schemas import (
    CLEANED,
    INT,
    LONG,
    RAW,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from skytally.sources.folded import AggregatedTable
from skytally.sources.tables import MergedTable
from skytally.sources.warehouse import Warehouse
from skytally.streaming import running
from skytally.streaming.consumers import quarantine
from skytally.streaming.producers import run_counters

# Distance to the nearest centroid, in standard deviations, above which a report raises an alert.
ALERT_THRESHOLD = 3.0

# Grace period for active readers to finish before superseded files are deleted.
READER_GRACE_SECONDS = 1800

_RAW_WITH_ARRIVAL = struct(
    RAW, arrival=struct(received_at=TIMESTAMP, delivery_id=LONG, position=INT)
)
_PATH_MATCH = struct(
    icao24=STRING,
    time_position=TIMESTAMP,
    envelope_received=TIMESTAMP,
    flat_received=TIMESTAMP,
    match_status=STRING,
)


@dataclass(frozen=True)
class LiveTable:
    """A stream and its target ``table``, which remains readable while it is being updated."""

    warehouse: Warehouse
    table: MergedTable | AggregatedTable
    stream: DataFrame
    store: Callable[[DataFrame, str], None]

    def start(self, cadence_seconds: float | None = None) -> StreamingQuery:
        def write_and_clean_up(batch_df: DataFrame, load_id: str) -> None:
            self.store(batch_df, load_id)
            self.table.drop_own_superseded(READER_GRACE_SECONDS)

        checkpoint = self.warehouse.checkpoint(self.table.folder.name)
        return running.start(
            self.stream, write_and_clean_up, checkpoint, cadence_seconds, "update"
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the table's contents."""
        running.finish(self.start())
        return self.table.read()


def _create_live_table(
    warehouse: Warehouse,
    name: str,
    aggregated_df: DataFrame,
    key_cols: Sequence[str],
    dated_by: str | None = None,
) -> LiveTable:
    table = MergedTable(warehouse.live(name), aggregated_df.schema, key_cols, dated_by)

    def upsert_batch(updates_df: DataFrame, load_id: str) -> None:
        # Repartitioning reduces the file count and drops the batch's sort order, which Spark 4.1
        # fails to cache.
        table.merge(repartition_by_cores(updates_df), load_id)

    return LiveTable(warehouse, table, aggregated_df, upsert_batch)


def producer_counters(warehouse: Warehouse, snapshots: DataFrame) -> LiveTable:
    """Track poll, error, message and flight counts and the last publish time per collection run."""
    return _create_live_table(
        warehouse, "producer_counters", run_counters(snapshots), ["run_id"]
    )


def aircraft_states(warehouse: Warehouse, raw: DataFrame) -> LiveTable:
    """Track the latest state of each aircraft. Late reports never overwrite a newer state."""
    state_cols = (
        "callsign",
        "time_position",
        "longitude",
        "latitude",
        "baro_altitude",
        "velocity",
    )
    return _create_live_table(
        warehouse,
        "aircraft_states",
        latest_aircraft_states(clean(raw), state_cols),
        ["icao24"],
    )


def region_windows(
    warehouse: Warehouse,
    raw: DataFrame,
    length: str = "15 minutes",
    slide: str = "5 minutes",
) -> LiveTable:
    """Track congestion per region in sliding event-time windows. Late data updates past windows."""
    windows_df = (
        filter_timestamped(filter_airborne(clean(raw)))
        .groupBy(F.window("time_position", length, slide), "geographic_region")
        .agg(
            flight_count(),
            F.count_if(lag_seconds() > LATE_AFTER_SECONDS).alias("late_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "geographic_region",
            "flight_count",
            "late_count",
            congestion_level(),
        )
    )
    key_cols = ["window_start", "geographic_region"]
    return _create_live_table(
        warehouse, "region_windows", windows_df, key_cols, "window_start"
    )


def latest_flat_reports(warehouse: Warehouse, deliveries_df: DataFrame) -> LiveTable:
    """Maintain the latest labelled version of each report directly from flat messages."""
    name = "latest_flat_reports"
    table = AggregatedTable(
        warehouse.live(name), CLEANED, latest_labelled, "time_position"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(messages.unpack_flat(spread(batch_df))) as unpacked_df:
            quarantine(warehouse, unpacked_df, name, load_id)
            valid_df = filter_valid_reports(
                messages.extract_raw_rows(unpacked_df).drop("arrival")
            )
            table.add(with_processed_at(valid_df), load_id)

    return LiveTable(warehouse, table, deliveries_df, write_batch)


def first_arrivals(warehouse: Warehouse, deliveries_df: DataFrame) -> LiveTable:
    """Deduplicate envelope reports by earliest arrival, keeping all reports with no timestamp.

    Each row retains its ``arrival``, so the copy received first is kept even if processed later.
    """
    name = "first_arrivals"
    table = AggregatedTable(
        warehouse.live(name), _RAW_WITH_ARRIVAL, earliest_arrivals, "time_position"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(messages.unpack_envelopes(spread(batch_df))) as unpacked_df:
            quarantine(warehouse, unpacked_df, name, load_id)
            table.add(messages.extract_raw_rows(unpacked_df), load_id)

    return LiveTable(warehouse, table, deliveries_df, write_batch)


def _combine_alerts(alerts_df: DataFrame) -> DataFrame:
    return aggregate_by_key(
        alerts_df,
        REPORT_KEY,
        anomaly_score="max",
        alert_rows="sum",
        first_ingested="min",
    )


def anomaly_alerts(
    warehouse: Warehouse,
    raw: DataFrame,
    model: Model,
    threshold: float = ALERT_THRESHOLD,
) -> LiveTable:
    """Maintain one alert per report more than ``threshold`` from its nearest ``model`` centroid."""
    alerts_df = (
        score(filter_timestamped(prepare_model_input(clean(raw))), model)
        .filter(F.col("distance") > threshold)
        .selectExpr(
            *REPORT_KEY,
            "distance AS anomaly_score",
            "1L AS alert_rows",
            "ingestion_timestamp AS first_ingested",
        )
    )
    folder = warehouse.live("anomaly_alerts")
    table = AggregatedTable(folder, alerts_df.schema, _combine_alerts, "time_position")
    return LiveTable(warehouse, table, alerts_df, table.add)


def flight_sessions(
    warehouse: Warehouse, raw: DataFrame, gap_seconds: int = MAX_GAP_SECONDS
) -> LiveTable:
    """Maintain flight sessions, including open ones. A late report can merge two sessions."""
    merge_sessions = partial(sessions.join_sessions, gap_seconds=gap_seconds)
    folder = warehouse.live("flight_sessions")
    table = AggregatedTable(
        folder, sessions.SESSION, merge_sessions, "last_seen", across_dates=True
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.add(sessions.aggregate_partial_sessions(batch_df, gap_seconds), load_id)

    reports_df = filter_timestamped(filter_airborne(clean(raw))).select(
        *REPORT_KEY, "baro_altitude"
    )
    return LiveTable(warehouse, table, reports_df, write_batch)


def path_matches(
    warehouse: Warehouse,
    envelopes: DataFrame,
    flat: DataFrame,
    tolerance_seconds: int = 60,
) -> LiveTable:
    """Compare each report's first envelope and flat-message arrivals to show which path lags."""
    status_cases = [
        ("flat_received IS NULL", "ENVELOPE_ONLY"),
        ("envelope_received IS NULL", "FLAT_ONLY"),
        (f"abs(delay) <= {tolerance_seconds}", "MATCHED"),
    ]

    def reconcile_arrivals(arrivals_df: DataFrame) -> DataFrame:
        return (
            aggregate_by_key(
                arrivals_df, REPORT_KEY, envelope_received="min", flat_received="min"
            )
            .withColumn("delay", seconds_between("envelope_received", "flat_received"))
            .selectExpr(
                "* EXCEPT (delay)",
                f"{case_when_sql(status_cases, 'DELAYED')} AS match_status",
            )
        )

    table = AggregatedTable(
        warehouse.live("path_matches"), _PATH_MATCH, reconcile_arrivals, "time_position"
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        unpacked_df = messages.unpack_by_format(spread(batch_df))
        arrivals_df = filter_timestamped(
            messages.extract_raw_rows(unpacked_df, "message_format")
        ).selectExpr(
            *REPORT_KEY,
            "if(message_format = 'ENVELOPE', arrival.received_at, NULL) AS envelope_received",
            "if(message_format = 'FLAT', arrival.received_at, NULL) AS flat_received",
        )
        table.add(arrivals_df, load_id)

    deliveries_df = envelopes.withColumn(
        "message_format", F.lit("ENVELOPE")
    ).unionByName(flat.withColumn("message_format", F.lit("FLAT")))
    return LiveTable(warehouse, table, deliveries_df, write_batch)

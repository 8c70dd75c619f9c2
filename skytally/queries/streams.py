"""Streaming jobs, each run until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.frames import union_all, with_fields
from skytally.plans.anomalies import install_model, stored_model
from skytally.queries.inputs import create_empty_warehouse, stream
from skytally.sources.landed import API_SNAPSHOTS, ENVELOPE_MESSAGES, FLAT_MESSAGES
from skytally.streaming import live, producers, running
from skytally.streaming.consumers import EnvelopeSubscriber, FlatLoader, TopicRouter
from skytally.streaming.online_model import OnlineModel

_ENVELOPE_OUTLINE = """
    metadata struct<
        ingestion_type string, api_timestamp long, ingestion_timestamp timestamp, flight_count long
    >,
    flights array<struct<icao24 string, callsign string>>
"""
_FLAT_OUTLINE = """
    icao24 string, callsign string, origin_country string, squawk string,
    ingestion_source string, ingestion_timestamp timestamp
"""


def _produce_and_read_topic(
    spark: SparkSession, data_dir: str, produce: Callable, schema: str
) -> DataFrame:
    """Run a producer and read its topic back, parsing each payload with ``schema``."""
    warehouse = create_empty_warehouse(spark)
    topic = warehouse.topic("reports")
    checkpoint = warehouse.checkpoint("producer")
    snapshots = stream(spark, data_dir, API_SNAPSHOTS)
    running.finish(produce(snapshots, topic, checkpoint, cadence_seconds=None))
    return with_fields(topic.read(), f"from_json(payload, '{schema}')")


def stream_envelope_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope published for each poll."""
    envelopes = _produce_and_read_topic(
        spark, data_dir, producers.produce_envelopes, _ENVELOPE_OUTLINE
    )
    return envelopes.selectExpr(
        "poll_id",
        "metadata.*",
        "flights.icao24 AS addresses",
        "flights.callsign AS callsigns",
        "payload",
    )


def stream_flat_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat message published for each aircraft and poll."""
    return _produce_and_read_topic(
        spark, data_dir, producers.produce_flat_messages, _FLAT_OUTLINE
    ).select(
        "poll_id",
        "state_index",
        "icao24",
        "callsign",
        "origin_country",
        "squawk",
        "ingestion_source",
        "ingestion_timestamp",
        "payload",
    )


def stream_producer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's running counters for each collection run."""
    snapshots = stream(spark, data_dir, API_SNAPSHOTS)
    return live.producer_counters(create_empty_warehouse(spark), snapshots).catch_up()


def stream_envelope_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the envelope deliveries and return the raw table."""
    warehouse = create_empty_warehouse(spark)
    EnvelopeSubscriber(warehouse).run(stream(spark, data_dir, ENVELOPE_MESSAGES))
    return warehouse.raw.read()


def stream_subscriber_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope delivery's audit entry, with the quarantined payload if it failed."""
    warehouse = create_empty_warehouse(spark)
    EnvelopeSubscriber(warehouse).run(stream(spark, data_dir, ENVELOPE_MESSAGES))
    payloads = warehouse.rejects.read().select("delivery_id", "rejected_payload")
    return warehouse.audit_trail("delivery_id", "message_id").join(
        payloads, "delivery_id", "left"
    )


def stream_flat_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the flat deliveries and return the raw table."""
    warehouse = create_empty_warehouse(spark)
    FlatLoader(warehouse).run(stream(spark, data_dir, FLAT_MESSAGES))
    return warehouse.raw.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports in the envelope deliveries, keeping the first arrival."""
    deliveries = stream(spark, data_dir, ENVELOPE_MESSAGES)
    return (
        live.first_arrivals(create_empty_warehouse(spark), deliveries)
        .catch_up()
        .drop("arrival")
    )


def stream_topic_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both queues as one mixed topic and return each delivery's routing outcome."""
    warehouse = create_empty_warehouse(spark)
    queues = [
        stream(spark, data_dir, table).withColumn("source_table", F.lit(table.name))
        for table in (ENVELOPE_MESSAGES, FLAT_MESSAGES)
    ]
    TopicRouter(warehouse).run(union_all(queues))
    return warehouse.routing_log.read()


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest labelled version of each report in the flat deliveries."""
    deliveries = stream(spark, data_dir, FLAT_MESSAGES)
    reports = live.latest_flat_reports(
        create_empty_warehouse(spark), deliveries
    ).catch_up()
    return reports.drop("processed_at")


def stream_path_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's delivery path (envelope, flat or both) and the lag between arrivals."""
    queues = (
        stream(spark, data_dir, table) for table in (ENVELOPE_MESSAGES, FLAT_MESSAGES)
    )
    return live.path_matches(create_empty_warehouse(spark), *queues).catch_up()


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion per region over 15-minute windows that slide every 5 minutes."""
    return live.region_windows(
        create_empty_warehouse(spark), stream(spark, data_dir)
    ).catch_up()


def stream_active_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of each aircraft for the live map."""
    return live.aircraft_states(
        create_empty_warehouse(spark), stream(spark, data_dir)
    ).catch_up()


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's airborne reports."""
    return live.flight_sessions(
        create_empty_warehouse(spark), stream(spark, data_dir)
    ).catch_up()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per report that the stored model flags as anomalous."""
    warehouse = create_empty_warehouse(spark)
    install_model(warehouse)
    alerts = live.anomaly_alerts(
        warehouse, stream(spark, data_dir), stored_model(warehouse)
    )
    return alerts.catch_up()


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behaviour clusters after streaming updates that down-weight older reports."""
    warehouse = create_empty_warehouse(spark)
    install_model(warehouse)
    model = OnlineModel(warehouse, stream(spark, data_dir), stored_model(warehouse))
    running.finish(model.start())
    return model.clusters()

"""Air-traffic analytics on Spark: ingest position reports, clean them, measure congestion and
detect anomalous flight behaviour."""

__version__ = "0.1.0"

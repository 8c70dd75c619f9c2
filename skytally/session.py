"""Spark session defaults and the shared directory for checkpoints and scratch tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoints of intermediate results that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A response can be several megabytes, so a batch of 4,096 would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    # Each micro-batch runs several plans. Keep their generated code cached across batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, which do not affect query results."""
    builder = SparkSession.builder.appName("skytally").config(
        map=_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder. On a cluster that folder would be lost
    with its machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        root = tempfile.mkdtemp(prefix="skytally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_root(spark)}/skytally-{uuid.uuid4().hex}"

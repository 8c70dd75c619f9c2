"""Batch and streaming readers for input files landed by upstream systems."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.sources.folders import Folder

# Maximum files per micro-batch. The rest are processed in later batches, oldest first.
MAX_FILES = 100
MAX_RESPONSE_FILES = 1000

_JSON_FILES = {
    "format": "binaryFile",
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}
_WHOLE_FILE = "path string, modificationTime timestamp, length long, content binary"

# Number of batches between file source log compactions, each of which rewrites the whole log.
_BATCHES_PER_LOG_REWRITE = 1000


def _configure_for_many_files(spark: SparkSession) -> None:
    """Reduce per-batch metadata overhead through session config, as there are no reader options.

    By default Spark launches one task per file just to look up its size, and compacts the file
    source log every ten batches. Values already set by the user are preserved.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.streaming.fileSource.log.compactInterval": _BATCHES_PER_LOG_REWRITE,
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def file_stream(
    spark: SparkSession, schema: StructType | str, max_files: int
) -> DataStreamReader:
    """Create a stream reader limited to ``max_files`` new files per micro-batch.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the
    newest one, which can happen with copied files.
    """
    _configure_for_many_files(spark)
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


@dataclass(frozen=True)
class LandedTable:
    """A Parquet input table. Its path may be a single file or a folder that receives new files."""

    name: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, max_files: int = MAX_FILES
    ) -> DataFrame:
        """Stream files as they arrive."""
        if Folder(spark, path).is_file():
            # The file source requires a directory or a glob, so convert the file name to a glob.
            parent, sep, name = path.rpartition("/")
            path = f"{parent}{sep}{{{name}}}"
        return file_stream(spark, self.schema, max_files).parquet(path)


FLIGHTS_RAW = LandedTable("flights_raw", schemas.RAW)
ACTIVITY_LOG = LandedTable("activity_log", schemas.ACTIVITY_LOG)
API_SNAPSHOTS = LandedTable("api_snapshots", schemas.SNAPSHOT)
ENVELOPE_MESSAGES = LandedTable("envelope_messages", schemas.DELIVERY)
FLAT_MESSAGES = LandedTable("flat_messages", schemas.DELIVERY)
ARCHIVE_FILES = LandedTable("archive_files", schemas.ARCHIVE_FILE)


@dataclass(frozen=True)
class LandedFiles:
    """A view of a landed table that treats each file as one load."""

    spark: SparkSession
    table: LandedTable
    path: str

    def loads(self) -> list[str]:
        return self.table.read(self.spark, self.path).inputFiles()

    def read_loads(self, files: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(*files)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` to a Parquet scan by hashing the file name, file size and row index."""
    metadata_cols = (
        f"_metadata.{name}" for name in ("file_name", "file_size", "row_index")
    )
    return df.withColumn("row_id", F.xxhash64(*metadata_cols))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the paths of all non-empty files under ``path`` that are visible to Spark readers."""
    return spark.read.load(path, **_JSON_FILES | {"pathGlobFilter": pattern}).select(
        "path"
    )


def _as_archive_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("path").alias("object_path"),
        F.col("modificationTime").alias("written_at"),
        F.col("content").cast("string"),
    )


def _as_snapshots(files: DataFrame, poll_mode: str) -> DataFrame:
    return files.select(
        F.xxhash64("path").alias("poll_id"),
        F.xxhash64(F.regexp_replace("path", "[^/]*$", "")).alias("run_id"),
        F.lit(poll_mode).alias("poll_mode"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.json`` file under ``path`` as one row with the archive_files schema."""
    return _as_archive_files(spark.read.load(path, **_JSON_FILES))


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read API responses, stored as one JSON file each, with the api_snapshots schema.

    ``poll_id`` is a hash of the file path, ``run_id`` is a hash of its parent directory, and
    ``fetched_at`` is the file's modification time.
    """
    return _as_snapshots(spark.read.load(path, **_JSON_FILES), "batch")


def stream_response_files(
    spark: SparkSession, path: str, max_files: int = MAX_RESPONSE_FILES
) -> DataFrame:
    """Stream response files as they arrive. See :func:`read_response_files` for the schema.

    Spark assigns at most 32 files to a task, however small they are. Coalesce each batch to one
    partition per core, since every task writes its own files for the downstream query to open.
    """
    files = file_stream(spark, _WHOLE_FILE, max_files).load(path, **_JSON_FILES)
    return _as_snapshots(files, "streaming").coalesce(
        spark.sparkContext.defaultParallelism
    )

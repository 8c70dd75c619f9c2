"""Warehouse layout: a single root directory for all tables, topics and streaming checkpoints."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.schemas import INT, LONG, STRING, TIMESTAMP, struct
from skytally.sources.archive import Archive
from skytally.sources.folded import DeltaVersions
from skytally.sources.folders import Folder
from skytally.sources.tables import (
    AppendedTable,
    PartitionVersions,
    ReplacedTable,
    Versions,
)
from skytally.sources.topic import Topic

DEFAULT_DATABASE = "air_traffic"
CLEANED_TABLE = "flights_cleaned"

_REJECTED_DELIVERY = struct(
    stream=STRING,
    source_table=STRING,
    delivery_id=LONG,
    message_id=LONG,
    received_at=TIMESTAMP,
    error=STRING,
    rejected_payload=STRING,
)
_ROUTED_DELIVERY = struct(
    source_table=STRING,
    delivery_id=LONG,
    message_format=STRING,
    outcome=STRING,
    rows_loaded=LONG,
)
_RECORD_ORIGIN = struct(source_table=STRING, source_id=LONG, record_index=INT)
_RECOVERED_RECORD = StructType([*_RECORD_ORIGIN, *schemas.RAW])
_FAULTY_RECORD = struct(_RECOVERED_RECORD, reason=STRING)


class Warehouse:
    """Stores all state under ``root``. The catalog ``database`` only provides SQL access."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        if not (database.isascii() and database.isidentifier()):
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self.raw = AppendedTable(
            self.root / "flights_raw",
            schemas.RAW,
            schemas.RAW_REQUIRED,
            dated_by="time_position",
        )
        self.audit = AppendedTable(
            self.root / "activity_log",
            schemas.AUDIT_ENTRY,
            schemas.ACTIVITY_LOG_REQUIRED,
        )
        self.rejects = AppendedTable(
            self.root / "rejected_deliveries", _REJECTED_DELIVERY
        )
        self.routing_log = AppendedTable(self.root / "routing_log", _ROUTED_DELIVERY)
        self.recovered = AppendedTable(
            self.root / "recovered_records", _RECOVERED_RECORD
        )
        self.faulty = AppendedTable(self.root / "faulty_records", _FAULTY_RECORD)
        self.archive = Archive(self.root / "archive")
        self.cleaned = self.dataset(CLEANED_TABLE)

    def appended_tables(self) -> list[AppendedTable]:
        return [
            self.raw,
            self.audit,
            self.rejects,
            self.routing_log,
            self.recovered,
            self.faulty,
        ]

    def audit_trail(self, *id_cols: str) -> DataFrame:
        """Return the audit entries, with the poll or delivery ``id_cols`` as leading columns."""
        audit_df = self.audit.read().select(*id_cols, *schemas.ACTIVITY_LOG.names)
        return audit_df.withColumnRenamed("pipeline", "job_name")

    def dataset(self, name: str) -> ReplacedTable:
        """Return a full-refresh table, such as the cleaned table, a model or a dashboard chart."""
        return ReplacedTable(self.root / "datasets" / name)

    def datasets(self) -> list[ReplacedTable]:
        """Return the datasets that have at least one committed version."""
        tables = map(ReplacedTable, self.root.glob("datasets/*"))
        return [table for table in tables if table.newest()]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a dataset, update its catalog location and return the stored rows."""
        table = self.dataset(name)
        stored_df = table.replace(df)
        self.point_catalog(table, df.schema)
        return stored_df

    def live(self, name: str) -> Folder:
        """Return the directory of a live table maintained by incremental merges."""
        return self.root / "live" / name

    def export(self, name: str) -> Versions:
        return Versions(self.root / "exports" / name)

    def topic(self, name: str) -> Topic:
        return Topic(self.root / "topics" / name)

    def checkpoint(self, stream_name: str) -> Folder:
        return self.root / "checkpoints" / stream_name

    def obsolete_folders(self) -> list[Folder]:
        """Return the superseded directories of all tables, for a retention policy to delete."""
        tables = [
            *self.appended_tables(),
            *self.datasets(),
            *map(Versions, self.root.glob("exports/*")),
            *map(PartitionVersions, self.root.glob("live/*")),
            *map(DeltaVersions, self.root.glob("live/*")),
        ]
        return [folder for table in tables for folder in table.obsolete()]

    def is_in_catalog(self) -> bool:
        """Return whether ``database`` is registered with this warehouse's root as its location."""
        if not self.spark.catalog.databaseExists(self.database):
            return False
        location = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return self.root.path in (location, unquote(location))

    def declare(
        self, table: Versions, schema: StructType, required: Sequence[str] = ()
    ) -> None:
        """Register the current version of ``table`` as an external table, unless one exists."""
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{table.folder.name} ({columns_ddl})"
            " USING parquet OPTIONS (recursiveFileLookup true) LOCATION :location"
            " TBLPROPERTIES (required_columns = :required)",
            {"location": table.current().path, "required": ",".join(required)},
        )

    def point_catalog(self, table: Versions, schema: StructType) -> None:
        """Set a table's catalog location to its current version, if the warehouse is registered."""
        if self.is_in_catalog():
            self.declare(table, schema)
            self.spark.sql(
                f"ALTER TABLE {self.database}.{table.folder.name} SET LOCATION :location",
                {"location": table.current().path},
            )

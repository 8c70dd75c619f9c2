"""Parquet tables that remain readable and safe to retry if a job fails mid-write.

Plain Parquet has no transactions, so every write stages a new directory and commits it with a
single rename. Nothing is overwritten: ``obsolete`` lists the directories that a retention policy
may delete once no reader needs them.

    <table>/v000000001/                       ReplacedTable: the latest version is the table
    <table>/v000000001/load_id=<id>/          AppendedTable: the loads in the latest version
    <table>/v000000001-<id>/part=<date>/      MergedTable: the latest version of each partition
    <table>/v000000001-<id>/delta=<date>/     AggregatedTable (in ``folded``): deltas merged on read
"""

import logging
import re
import time
from collections import deque
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skytally.functions.clock import utc_date
from skytally.operators import frames
from skytally.schemas import STRING, struct
from skytally.sources.folders import Folder
from skytally.sources.landed import MAX_FILES, file_stream

_LOAD_ID_PATTERN = re.compile(r"\w[\w.-]*", re.ASCII)

# The "+" prefix distinguishes compaction output from loads that add new rows.
_COMPACTED_PARTITION = "load_id=+compacted"
_UNCOMPACTED_GLOB = "load_id=[!+]*"
# Manifest file that lists the load IDs included in a compaction.
_COMPACTED_LOADS = "_absorbed"

_log = logging.getLogger(__name__)


def _parse_partition_value(folder: Folder) -> str:
    return folder.name.partition("=")[2]


def _version_globs_from(start: str) -> list[str]:
    """Return glob patterns that together match version ``start`` and all later versions."""
    digits = [(i, int(digit)) for i, digit in enumerate(start) if digit in "012345678"]
    return [start, *(f"{start[:i]}[{digit + 1}-9]*" for i, digit in digits)]


def write_parquet(df: DataFrame, target: Folder, *partition_by: str) -> None:
    # Spark's default timestamp encoding has no statistics, which prevents time filters from
    # skipping row groups. It can only be changed in the session config, not with a write option.
    df.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    df.write.partitionBy(*partition_by).parquet(target.path)


def read_parquet(
    spark: SparkSession, folders: Collection[Folder], schema: StructType
) -> DataFrame:
    """Read ``folders`` recursively, or return an empty DataFrame if none are given."""
    if not folders:
        return frames.create_local_df(spark, [], schema)
    paths = (folder.path for folder in folders)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def date_partition(dated_by: str | None) -> Column:
    """Return a column's UTC date as a partition value, or "undated" if null or not specified."""
    date = utc_date(dated_by).cast("string") if dated_by else F.lit(None)
    return F.coalesce(date, F.lit("undated"))


class Versions:
    """A directory of numbered versions, where the highest number is the current version."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def versions(self) -> list[Folder]:
        return self.folder.glob("v*")

    def newest(self) -> Folder | None:
        return self.folder.last("v*")

    def current(self) -> Folder:
        latest = self.newest()
        if latest is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self.folder.path} yet"
            )
        return latest

    def next_version(self, load_id: str = "") -> Folder:
        """Return the next version directory, named so the data and load ID commit atomically."""
        latest = self.newest()
        number = int(latest.name[1:].partition("-")[0]) + 1 if latest else 1
        return self.folder / f"v{number:09d}{load_id and '-'}{load_id}"

    def loads(self) -> list[str]:
        """Return the IDs of the loads committed to the table."""
        return [version.name.partition("-")[2] for version in self.versions()]

    def has(self, load_id: str) -> bool:
        return self.folder.last(f"v?????????-{load_id}") is not None

    def obsolete(self) -> list[Folder]:
        """Return the superseded directories that new readers no longer use."""
        return self.versions()[:-1]


class ReplacedTable(Versions):
    """A full-refresh table. Readers see the previous version until the new one is committed."""

    def replace(self, df: DataFrame, load_id: str = "") -> DataFrame:
        """Write ``df`` as a new table version and return a DataFrame that reads from it."""
        version = self.next_version(load_id)
        with version.publishing() as staging_dir:
            write_parquet(df, staging_dir)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. The result stays pinned to it even if the table is replaced."""
        return self.spark.read.load(self.current().path, "parquet", schema)


class AppendedTable(Versions):
    """An append-only table of named loads. Batch and streaming jobs can append concurrently.

    If ``dated_by`` is set, rows are partitioned by ``event_date``, the UTC date of that column.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        required: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        super().__init__(folder)
        self.schema = schema
        self.required = required
        self.dated_by = dated_by
        self._absorbed_by: dict[str, frozenset[str]] = {}

    def create(self) -> Folder:
        """Return the current version directory, creating it if the table is new."""
        return self.newest() or (self.folder / "v000000001").create()

    def loads(self) -> list[str]:
        """Return the IDs of all loads, including compacted ones."""
        latest = self.newest()
        if latest is None:
            return []
        return [
            *sorted(self._absorbed(latest)),
            *map(_parse_partition_value, latest.glob(_UNCOMPACTED_GLOB)),
        ]

    def has(self, load_id: str) -> bool:
        latest = self.newest()
        if latest is None:
            return False
        return (latest / f"load_id={load_id}").exists() or load_id in self._absorbed(
            latest
        )

    def is_empty(self) -> bool:
        return self.folder.last("v*/load_id=*") is None

    def append(
        self,
        df: DataFrame,
        load_id: str,
        check_required: bool = True,
        rebalance: bool = False,
    ) -> None:
        """Append ``df``, matching columns by name, unless ``load_id`` is already committed.

        A null in a required column fails the whole load. Missing columns are written as null.
        ``rebalance`` adds a shuffle to avoid writing one file per task and date.
        """
        if not _LOAD_ID_PATTERN.fullmatch(load_id):
            raise ValueError(
                f"A load id has only letters, digits and _.- but not {load_id!r}"
            )
        if self.has(load_id):
            _log.info("%s holds the load %s already", self.folder.name, load_id)
            return
        with (self.create() / f"load_id={load_id}").publishing() as staging_dir:
            self._write(self._conformed(df, check_required), staging_dir, rebalance)

    def prepare(self, df: DataFrame, load_id: str) -> None:
        """Stage a load, hidden from readers until it is committed in this run or a later one."""
        with (self.folder / f"_prepared/load_id={load_id}").publishing() as staging_dir:
            self._write(self._conformed(df, check_required=True), staging_dir)

    def prepared(self) -> list[str]:
        return [
            _parse_partition_value(load_dir)
            for load_dir in self.folder.glob("_prepared/load_id=*")
        ]

    def commit(self, load_id: str) -> None:
        dir_name = f"load_id={load_id}"
        (self.folder / "_prepared" / dir_name).move_to(self.create() / dir_name)

    def scan(self) -> DataFrame:
        """Read all rows with their original ``load_id`` and ``event_date`` partition value."""
        schema = struct(
            self.schema, first_load=STRING, load_id=STRING, event_date=DateType()
        )
        version = self.newest()
        if version is None:
            df = frames.create_local_df(self.spark, [], schema)
        else:
            df = self.spark.read.schema(schema).parquet(version.path)
        return df.withColumn("load_id", F.coalesce("first_load", "load_id")).drop(
            "first_load"
        )

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the whole table, or a single load if ``load_id`` is given."""
        return (
            self.read_loads([load_id])
            if load_id
            else self.scan().drop("load_id", "event_date")
        )

    def read_loads(self, load_ids: Collection[str]) -> DataFrame:
        """Read the given loads, listing only the directories that contain them."""
        version = self.create()
        load_dirs = [version / f"load_id={load_id}" for load_id in load_ids]
        df = read_parquet(
            self.spark, list(filter(Folder.exists, load_dirs)), self.schema
        )
        if compacted_ids := sorted(self._absorbed(version).intersection(load_ids)):
            compacted_schema = struct(self.schema, first_load=STRING)
            compacted_df = read_parquet(
                self.spark, [version / _COMPACTED_PARTITION], compacted_schema
            )
            matching_df = compacted_df.filter(F.col("first_load").isin(compacted_ids))
            df = df.union(matching_df.drop("first_load"))
        return df

    def stream(self, checkpoint: Folder, max_files: int = MAX_FILES) -> DataFrame:
        """Stream each row once: the version current at first startup, then every new load.

        The starting version is recorded in ``checkpoint``. Later compaction output is skipped.
        """
        marker = checkpoint.last("first_version/v*")
        if marker is None:
            start_version = "v000000001" if checkpoint.exists() else self.create().name
            marker = (checkpoint / "first_version" / start_version).create()
        load_globs = (
            f"{version}/{_UNCOMPACTED_GLOB}"
            for version in _version_globs_from(marker.name)
        )
        pattern = f"{self.folder.path}/{{{marker.name}/{_COMPACTED_PARTITION},{','.join(load_globs)}}}"
        reader = file_stream(self.spark, self.schema, max_files)
        return reader.parquet(pattern, recursiveFileLookup=True)

    def read_times_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the time range that ``df`` covers on each of its dates.

        Only those date partitions are listed, and Parquet statistics skip files outside the ranges.
        """
        ts_col, version = self.dated_by, self.create()
        bounds = (F.unix_micros(agg_func(ts_col)) for agg_func in (F.min, F.max))
        partition_dirs, predicates = [], ["false"]
        for date, start, end in df.groupBy(utc_date(ts_col)).agg(*bounds).collect():
            partition_dirs += version.glob(f"load_id=*/event_date={date or '__*'}")
            in_range = f"{ts_col} >= timestamp_micros({start}) AND {ts_col} <= timestamp_micros({end})"
            predicates.append(in_range if date else f"{ts_col} IS NULL")
        return read_parquet(self.spark, partition_dirs, self.schema).filter(
            " OR ".join(predicates)
        )

    def compact(self) -> int:
        """Compact all loads into fewer files and commit after validating the row count.

        The new version records every load ID, so it does not depend on older versions. Pause all
        writers first: a concurrent load aborts the compaction and the current version is kept.
        """
        load_ids = self.loads()
        df = self.scan().drop("event_date")
        row_count = df.count()
        with self.next_version().publishing() as staging_dir:
            compacted_dir = staging_dir / _COMPACTED_PARTITION
            self._write(
                df.withColumnRenamed("load_id", "first_load"),
                compacted_dir,
                rebalance=True,
            )
            (staging_dir / _COMPACTED_LOADS).write_lines(load_ids)
            written_count = (
                self.spark.read.schema(self.schema).parquet(compacted_dir.path).count()
            )
            if written_count != row_count:
                raise RuntimeError(
                    f"Compaction wrote {written_count} rows of {row_count}"
                )
            if self.loads() != load_ids:
                raise RuntimeError(
                    f"{self.folder.path} received a load during compaction"
                )
        return row_count

    def _absorbed(self, version: Folder) -> frozenset[str]:
        if version.name not in self._absorbed_by:
            self._absorbed_by = {
                version.name: frozenset((version / _COMPACTED_LOADS).read_lines())
            }
        return self._absorbed_by[version.name]

    def _conformed(self, df: DataFrame, check_required: bool) -> DataFrame:
        def build_cast_expr(field: StructField) -> str:
            expr = field.name if field.name in df.columns else "NULL"
            if check_required and field.name in self.required:
                expr = f"coalesce({expr}, raise_error('Required column {field.name} is null'))"
            return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"

        return df.selectExpr(*map(build_cast_expr, self.schema))

    def _write(self, df: DataFrame, target: Folder, rebalance: bool = False) -> None:
        partition_cols = ["event_date"] if self.dated_by else []
        if self.dated_by:
            df = df.withColumn("event_date", utc_date(self.dated_by))
        if rebalance:
            # Coalesce small date partitions and split skewed ones across several tasks.
            df = df.hint("rebalance", *partition_cols)
        write_parquet(df, target, *partition_cols)


class PartitionVersions(Versions):
    """A versioned directory where each version contains only the partitions that changed."""

    def partitions(self) -> dict[str, Folder]:
        """Map each partition value to its current directory."""
        return {
            _parse_partition_value(folder): folder
            for folder in self.folder.glob("v*/part=*")
        }

    def obsolete(self) -> list[Folder]:
        folders = self.folder.glob("v*/part=*")
        latest = {_parse_partition_value(folder): folder for folder in folders}
        return [
            folder
            for folder in folders
            if folder is not latest[_parse_partition_value(folder)]
        ]


class MergedTable(PartitionVersions):
    """A copy-on-write table for moderate key cardinality. Each load rewrites affected partitions.

    Rows are partitioned by the UTC date of the ``dated_by`` column. Without it the table has a
    single partition, which suits tables that do not grow over time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        dated_by: str | None = None,
    ):
        super().__init__(folder)
        self.schema = schema
        self.key = key
        self.part = date_partition(dated_by)
        self._written: dict[str, Folder] = {}
        self._superseded: deque[tuple[float, Folder]] = deque()

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.partitions().values(), self.schema)

    def merge(self, updates_df: DataFrame, load_id: str) -> None:
        """Upsert ``updates_df`` by key, unless ``load_id`` is already committed."""
        with frames.cached(updates_df):
            # Runs on replay too: a stateful stream must evaluate every batch to commit its state.
            row_counts = dict(updates_df.groupBy(self.part).count().collect())
            if not row_counts or self.has(load_id):
                return
            affected_dirs = [
                folder
                for part in row_counts
                if (folder := self.folder.last(f"v*/part={part}"))
            ]
            existing_df, keys_df = read_parquet(
                self.spark, affected_dirs, self.schema
            ), updates_df.select(*self.key)
            if sum(row_counts.values()) <= frames.MAX_BROADCAST_ROWS:
                keys_df = F.broadcast(keys_df)
            self.rewrite(
                row_counts,
                frames.without_keys(existing_df, keys_df).unionByName(updates_df),
                load_id,
            )

    def rewrite(self, partitions: Collection[str], df: DataFrame, load_id: str) -> None:
        """Replace the entire contents of ``partitions`` with ``df``."""
        version = self.next_version(load_id)
        with version.publishing() as staging_dir:
            write_parquet(df.withColumn("part", self.part), staging_dir, "part")
            # A partition that is now empty still needs a directory to supersede its old version.
            for part in partitions:
                (staging_dir / f"part={part}").create()
        for part in partitions:
            if part in self._written:
                self._superseded.append((time.monotonic(), self._written[part]))
            self._written[part] = version / f"part={part}"

    def drop_own_superseded(self, grace_seconds: float) -> None:
        """Delete directories this writer created and superseded at least ``grace_seconds`` ago.

        A version left empty is also deleted, along with the record of its load ID. This is safe for
        a stream, which can only replay its latest batch.
        """
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= grace_seconds
        ):
            _, folder = self._superseded.popleft()
            (
                folder if len(folder.parent.glob("part=*")) > 1 else folder.parent
            ).remove()

"""Merge-on-read tables keyed by report or flight, where each load appends only its own rows.

Stored deltas are merged with an associative, commutative function. The cost of a load is therefore
independent of the size and age of the date partitions it touches. Once a partition has many deltas,
the newest and smallest are compacted into one, so each row is rewritten only a logarithmic number
of times.
"""

import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skytally.sources.folders import Folder
from skytally.sources.tables import (
    Versions,
    date_partition,
    read_parquet,
    write_parquet,
)

# A version named v000000009-+v000000004 supersedes its partition's deltas from v000000004 onwards.
_REPLACE_MARKER = "+"


class DeltaVersions(Versions):
    """Table versions that each add deltas to a set of date partitions."""

    def deltas(self, date: str = "*") -> dict[str, list[Folder]]:
        """Return the active delta folders of each date partition, oldest first."""
        deltas_by_date = defaultdict(list)
        for delta in self.folder.glob(f"v*/delta={date}"):
            date_deltas = deltas_by_date[delta.name.partition("=")[2]]
            replaced_from = delta.parent.name.partition(_REPLACE_MARKER)[2]
            while (
                replaced_from
                and date_deltas
                and date_deltas[-1].parent.name >= replaced_from
            ):
                date_deltas.pop()
            date_deltas.append(delta)
        return deltas_by_date

    def obsolete(self) -> list[Folder]:
        all_deltas = self.folder.glob("v*/delta=*")
        active_paths = {
            delta.path for deltas in self.deltas().values() for delta in deltas
        }
        return [delta for delta in all_deltas if delta.path not in active_paths]


class AggregatedTable(DeltaVersions):
    """A single-writer table that ``combine`` aggregates to one row per key.

    Rows are partitioned by the UTC date of ``dated_by``. Rows in different partitions are merged
    only if ``across_dates`` is set.
    """

    max_deltas = 16

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        combine: Callable[..., DataFrame],
        dated_by: str | None = None,
        across_dates: bool = False,
    ):
        super().__init__(folder)
        self.schema = schema
        self.combine = combine
        self.date = date_partition(dated_by)
        self.across_dates = across_dates
        self._own_versions: set[str] = set()
        self._latest_load: Folder | None = None
        self._superseded: deque[tuple[float, Folder]] = deque()

    def read(self) -> DataFrame:
        """Return one row per key.

        Partitions with a single delta are read without a shuffle unless ``across_dates`` is set.
        """
        compacted, to_merge = [], []
        for deltas in self.deltas().values():
            (to_merge if len(deltas) > 1 or self.across_dates else compacted).extend(
                deltas
            )
        df = read_parquet(self.spark, compacted, self.schema)
        return df.unionByName(self._combined(to_merge)) if to_merge else df

    def add(self, changes: DataFrame, load_id: str) -> None:
        """Aggregate and append ``changes``, unless ``load_id`` is already committed."""
        if not self.has(load_id):
            self._latest_load = self._write(self.combine(changes), load_id)
            for delta in self._latest_load.glob("delta=*"):
                self._fold_crowded(delta.name.partition("=")[2])

    def sources(self) -> set[str]:
        """Return the inputs already processed by :meth:`prepare`."""
        manifests = self.folder.glob("_intakes/[!_]*/_sources")
        return {source for manifest in manifests for source in manifest.read_lines()}

    def prepare(self, changes: DataFrame, sources: Collection[str]) -> None:
        """Stage the deltas of multiple loads in one job, with a manifest of their inputs.

        ``changes`` must have a ``load`` column, which is passed to ``combine`` as an extra key.
        """
        with (self.folder / "_intakes" / uuid.uuid4().hex).publishing() as staging_dir:
            deltas = self.combine(changes, "load").withColumn("delta", self.date)
            write_parquet(
                deltas.hint("rebalance", "load", "delta"), staging_dir, "load", "delta"
            )
            (staging_dir / "_sources").write_lines(sources)

    def commit_prepared(self) -> None:
        """Commit the loads staged by this run or an interrupted one, one at a time and in order."""
        for load in self.folder.glob("_intakes/[!_]*/load=*"):
            load.move_to(self.next_version(load.name.partition("=")[2]))
        self._fold_crowded()

    def drop_own_superseded(self, grace_seconds: float) -> None:
        """Delete deltas that this writer created and compacted at least ``grace_seconds`` ago.

        Versions left empty are also deleted, except that of the latest load, which is the only
        load that can be replayed.
        """
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= grace_seconds
        ):
            _, delta = self._superseded.popleft()
            delta.remove()
            if delta.parent.name != self._latest_load.name and not delta.parent.glob(
                "delta=*"
            ):
                delta.parent.remove()
                self._own_versions.discard(delta.parent.name)

    def _combined(self, deltas: Collection[Folder]) -> DataFrame:
        return self.combine(read_parquet(self.spark, deltas, self.schema))

    def _write(self, df: DataFrame, label: str) -> Folder:
        version = self.next_version(label)
        with version.publishing() as staging_dir:
            write_parquet(df.withColumn("delta", self.date), staging_dir, "delta")
        self._own_versions.add(version.name)
        return version

    def _fold_crowded(self, date: str = "*") -> None:
        """Compact the newest deltas of each partition that exceeds ``max_deltas``.

        Start with the last two and extend backwards, stopping before the first delta that is larger
        than all newer ones combined.
        """
        for deltas in self.deltas(date).values():
            if len(deltas) > self.max_deltas:
                sizes, start = [delta.size_bytes() for delta in deltas], len(deltas) - 2
                while start and sizes[start - 1] <= sum(sizes[start:]):
                    start -= 1
                min_version = (
                    deltas[start]
                    .parent.name.rpartition(_REPLACE_MARKER)[2]
                    .partition("-")[0]
                )
                self._write(
                    self._combined(deltas[start:]), _REPLACE_MARKER + min_version
                )
                own_deltas = (
                    delta
                    for delta in deltas[start:]
                    if delta.parent.name in self._own_versions
                )
                self._superseded.extend(
                    (time.monotonic(), delta) for delta in own_deltas
                )

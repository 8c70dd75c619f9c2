"""Jobs that update tables incrementally from new loads and compact their files.

Each table tracks progress by source load rather than by date. Late-arriving rows with an old
ingestion timestamp, such as backfilled rows, are therefore merged by the next run like any others.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytally.operators import cleaning, summaries, versions
from skytally.schemas import CLEANED
from skytally.sources.folded import AggregatedTable
from skytally.sources.landed import LandedFiles
from skytally.sources.tables import AppendedTable, date_partition
from skytally.sources.warehouse import Warehouse

Source = AppendedTable | LandedFiles


def _merge_new_loads(
    table: AggregatedTable,
    source: Source,
    build_updates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read new loads once and merge them into the table by ingestion date, oldest first."""
    if new_loads := sorted(set(source.loads()) - table.sources()):
        new_rows = source.read_loads(new_loads).withColumn(
            "load", date_partition("ingestion_timestamp")
        )
        table.prepare(build_updates(new_rows), new_loads)
    table.commit_prepared()
    return table.read()


def clean_daily_loads(warehouse: Warehouse, source: Source | None = None) -> DataFrame:
    """Upsert each report's latest labelled version from ``source``, by default the raw table."""
    folder = warehouse.live("latest_reports")
    return _merge_new_loads(
        AggregatedTable(folder, CLEANED, versions.latest_labelled, "time_position"),
        source or warehouse.raw,
        lambda raw: cleaning.with_processed_at(cleaning.filter_valid_reports(raw)),
    )


def summarize_daily_loads(
    warehouse: Warehouse, source: Source | None = None
) -> DataFrame:
    """Upsert one summary row per aircraft from ``source``, by default the raw table."""
    folder = warehouse.live("aircraft_summary")
    merged = _merge_new_loads(
        AggregatedTable(folder, summaries.SIGHTINGS, summaries.combine_sightings),
        source or warehouse.raw,
        lambda raw: summaries.to_sighting_summaries(raw, "load"),
    )
    return merged.selectExpr("* EXCEPT (named)", "named.callsign AS last_callsign")


def compact(warehouse: Warehouse, table: AppendedTable) -> int:
    """Compact a table's small loads into fewer files and return the verified row count."""
    row_count = table.compact()
    warehouse.point_catalog(table, table.schema)
    return row_count

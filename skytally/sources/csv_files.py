"""Read and write CSV reports, preserving string values and row order."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources.folders import Folder

# RFC 4180 quoting. A null is an empty field and '' is a quoted empty field.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(report_df: DataFrame, folder: Folder) -> None:
    """Write a small, sorted report as a single CSV file."""
    report_df.coalesce(1).write.options(**_CSV_OPTIONS).csv(folder.path)


def read_report(folder: Folder, schema: StructType) -> DataFrame:
    """Read a CSV report, adding each row's 1-based ``row_position`` within its file."""
    # By default the reader also parses '' as null. A unique null sentinel keeps them distinct.
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(folder.path, schema).withColumns(
        {"file": F.input_file_name(), "line": F.monotonically_increasing_id()}
    )
    position = F.row_number().over(Window.partitionBy("file").orderBy("line"))
    return df.select(*schema.names, position.alias("row_position"))

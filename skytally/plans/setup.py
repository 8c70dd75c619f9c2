"""Jobs that create a warehouse and import an existing raw table into it."""

from pyspark.sql import DataFrame

from skytally import schemas
from skytally.operators.frames import create_local_df
from skytally.schemas import BOOLEAN, INT, LONG, STRING, struct
from skytally.sources.warehouse import Warehouse

_COLUMN_DESCRIPTION = struct(
    table_name=STRING,
    column_name=STRING,
    column_position=INT,
    data_type=STRING,
    required=BOOLEAN,
    row_count=LONG,
)


def set_up(warehouse: Warehouse) -> None:
    """Create the database, the raw table and the audit table if they do not exist.

    Existing datasets, such as the cleaned table, are also registered in the catalog.
    """
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {warehouse.database} LOCATION :location",
        {"location": warehouse.root.create().path},
    )
    if not warehouse.is_in_catalog():
        raise RuntimeError(
            f"The database {warehouse.database} belongs to another folder"
        )
    for table, schema in (
        (warehouse.raw, schemas.RAW),
        (warehouse.audit, schemas.ACTIVITY_LOG),
    ):
        table.create()
        warehouse.declare(table, schema, table.required)
    for dataset in warehouse.datasets():
        warehouse.declare(dataset, dataset.read().schema)


def import_raw(
    warehouse: Warehouse, history: DataFrame, load_id: str = "import"
) -> None:
    """Import an existing raw table unchanged. Required columns are enforced only for new loads."""
    warehouse.raw.append(history, load_id, check_required=False)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the raw and audit tables, as registered in the catalog."""
    spark, rows = warehouse.spark, []
    for name in (warehouse.raw.folder.name, warehouse.audit.folder.name):
        qualified_name = f"{warehouse.database}.{name}"
        spark.catalog.refreshTable(qualified_name)
        table = spark.table(qualified_name)
        required_columns = (
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name} (required_columns)")
            .first()
            .value
        )
        row_count = table.count()
        rows += [
            {
                "table_name": name,
                "column_name": column,
                "column_position": position,
                "data_type": data_type,
                "required": column in required_columns.split(","),
                "row_count": row_count,
            }
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        ]
    return create_local_df(spark, rows, _COLUMN_DESCRIPTION)

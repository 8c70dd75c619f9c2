"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.frames import MAX_BROADCAST_ROWS
from skytally.session import scratch_path

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a document join key that also works for null or duplicate ids."""
    return F.struct(
        F.col("doc_id"), F.hash("text", *extra_cols).alias("content")
    ).alias("key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the array functions in ``body`` refer to it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, so it survives executor loss."""
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has few enough rows."""
    df = stored(df)
    return F.broadcast(df) if is_broadcastable(df) else df


def pack_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each row into a ``doc`` struct with a join ``key``, to avoid column name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("doc"))


def unpack_documents(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``doc`` struct into columns, adding or replacing those in ``result_cols``."""
    doc_cols = {
        name.lower() if name.lower() in result_cols else name: F.col("doc")[name]
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(column.alias(name) for name, column in (doc_cols | result_cols).items())
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once per row."""
    df = docs.select(F.struct("*").alias("doc"), struct_col.alias("results"))
    df = df.select("doc", F.inline(F.array("results")))
    return unpack_documents(df, **{name: F.col(name) for name in df.columns[1:]})


def with_global_row_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``place``, a zero-based global row index by ``order``, without a single-partition sort.

    Rows are numbered within range partitions. Only the partition row counts go to a single task.
    """
    partitioned = stored(
        df.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", preceding_rows.alias("place"))
    )
    local_index = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    joined = partitioned.join(F.broadcast(offsets), "part")
    return joined.withColumn("place", F.col("place") + local_index).drop("part")

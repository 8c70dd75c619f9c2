"""Helpers to start and stop streaming queries and enforce run deadlines."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.sources.folders import Folder

_POLL_SECONDS = 0.1


class DeadlineExceeded(Exception):
    """Raised to stop a timed run before its next batch, which is deferred to the next run."""


@dataclass
class _DeadlineGuard:
    """Rejects batches after ``deadline``, but always allows the first to guarantee progress."""

    deadline: float = math.inf
    passed: int = 0
    closed: bool = False

    def enter(self) -> None:
        self.closed = self.passed > 0 and time.monotonic() >= self.deadline
        if self.closed:
            raise DeadlineExceeded(
                "The time is up. Further input waits for the next run"
            )
        self.passed += 1


_deadline_guards: WeakKeyDictionary[StreamingQuery, _DeadlineGuard] = (
    WeakKeyDictionary()
)


def start(
    stream: DataFrame,
    store: Callable[[DataFrame, str], None],
    checkpoint: Folder,
    cadence_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``store(df, load_id)`` for each micro-batch, then commits offsets.

    A batch replayed after a restart has the same load ID, so tables can detect the duplicate.
    The ID includes the checkpoint's query ID, so a stream with a new checkpoint is never mistaken
    for a replay. If ``cadence_seconds`` is None, the query processes all available data and stops.
    """
    guard = _DeadlineGuard()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        guard.enter()
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        store(batch_df, f"{checkpoint.name}-{query_id[:8]}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    if cadence_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{cadence_seconds} seconds")
    query = writer.option("checkpointLocation", checkpoint.path).start()
    _deadline_guards[query] = guard
    return query


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return not status["isTriggerActive"] and status["message"].startswith("Waiting")


def finish(query: StreamingQuery, seconds: float | None = None) -> None:
    """Wait until a query terminates or ``seconds`` elapse, then stop it. Failures are re-raised.

    The query only stops between batches, so it overruns the deadline by at most one bounded batch.
    """
    guard = _deadline_guards[query]
    if seconds is not None:
        guard.deadline = time.monotonic() + seconds
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if time.monotonic() >= guard.deadline and _is_idle(query):
                break
    except StreamingQueryException:
        if not guard.closed:
            raise
    finally:
        query.stop()


def find_pending_files(files_df: DataFrame, checkpoint: Folder) -> DataFrame:
    """Return the files in ``files_df`` that are not yet committed in ``checkpoint``."""
    batch_ids = [
        int(commit.name)
        for commit in checkpoint.glob("commits/*")
        if commit.name.isdigit()
    ]
    if not batch_ids:
        return files_df
    source_log_df = files_df.sparkSession.read.json(
        (checkpoint / "sources/0").path, "path string, batchId long"
    )
    # Paths are URL-encoded in the source log, but not in the file listing.
    processed_df = source_log_df.filter(F.col("batchId") <= max(batch_ids)).selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path"
    )
    normalised_path = F.regexp_replace("path", ":/+", ":/").alias("path")
    return files_df.select(normalised_path).join(
        processed_df.select(normalised_path), "path", "anti"
    )


def count_pending_files(files_df: DataFrame, checkpoint: Folder) -> int:
    """Count the files in ``files_df`` that are not yet committed in ``checkpoint``."""
    return find_pending_files(files_df, checkpoint).count()

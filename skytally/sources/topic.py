"""A file-backed message topic stored as JSON Lines."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.documents import JSON_WRITE_OPTIONS
from skytally.schemas import DELIVERY, INT, LONG, MESSAGE, struct
from skytally.sources.folders import Folder
from skytally.sources.landed import MAX_FILES, file_stream, list_files

# Producers record each message's source poll and, for flat messages, its state index.
_PUBLISHED_MESSAGE = struct(MESSAGE, poll_id=LONG, state_index=INT)


class Topic:
    """A topic that supports multiple producers and delivers every message to each subscriber."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def publish(self, messages_df: DataFrame, batch_name: str) -> None:
        """Publish a batch of messages atomically. Republishing the same batch is a no-op."""
        batch_dir = self.folder / f"batch-{batch_name}"
        if not batch_dir.exists():
            with batch_dir.publishing() as staging_dir:
                messages_df.write.options(**JSON_WRITE_OPTIONS).json(staging_dir.path)
                # The first task writes a file even if it has no rows. Delete an empty file so it
                # does not count towards a subscriber's per-trigger file limit.
                if (
                    first_file := staging_dir.last("part-00000-*")
                ) and not first_file.size_bytes():
                    first_file.remove()

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        paths = [batch_dir.path for batch_dir in self.folder.glob("batch-*")]
        return self.spark.read.schema(_PUBLISHED_MESSAGE).json(paths)

    def files(self) -> DataFrame:
        """Return the ``path`` of each published file."""
        return list_files(self.spark, self.folder.create().path)

    def settled_batches(self) -> list[Folder]:
        """Return all batches except each producer's latest, needed to detect replays on restart."""
        by_producer = defaultdict(dict)
        for batch_dir in self.folder.glob("batch-*"):
            producer, _, batch_id = batch_dir.name.rpartition("-")
            if batch_id.isdigit():
                by_producer[producer][int(batch_id)] = batch_dir
        return [
            batches[batch_id]
            for batches in by_producer.values()
            for batch_id in sorted(batches)[:-1]
        ]

    def subscribe(self, max_files: int = MAX_FILES) -> DataFrame:
        """Stream one delivery per message, with ``received_at`` set to the publish time."""
        messages_df = file_stream(self.spark, MESSAGE, max_files).json(
            (self.folder / "batch-*").path
        )
        delivery_cols = {
            "delivery_id": F.col("message_id"),
            "received_at": F.col("publish_time"),
        }
        return messages_df.withColumns(delivery_cols).select(*DELIVERY.names)

"""JSON archive of decoded records, stored as received and before validation."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from skytally.functions.documents import JSON_WRITE_OPTIONS
from skytally.operators.frames import create_local_df
from skytally.operators.polls import filter_new_polls
from skytally.schemas import LONG, RAW, STRING, struct
from skytally.sources.folders import Folder

# Non-string raw fields are read as variants because the archive also contains invalid values.
_RECORD = struct(
    poll_id=LONG,
    archive_name=STRING,
    **{
        field.name: STRING if field.dataType == STRING else VariantType()
        for field in RAW
    },
    day=STRING,
)
_ARCHIVE_DATE_PATTERN = r"_(\d{8})_"


class Archive:
    """JSON Lines files partitioned by day. Each record includes its poll ID and archive name.

    One file per poll would create millions of small files, and the paths of polls made in the
    same second would collide.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def missing(self, polls: DataFrame) -> DataFrame | None:
        """Return the polls that are not yet archived, or None if all are already archived."""
        index_paths = [index.path for index in self.folder.glob("load_id=*/_polls/ids")]
        if not index_paths:
            return polls
        return filter_new_polls(
            polls, self.spark.read.schema("poll_id long").parquet(*index_paths)
        )

    def add(self, polls: DataFrame, records: DataFrame) -> None:
        """Atomically write ``records`` together with an index of the IDs in ``polls``."""
        with (self.folder / f"load_id={uuid.uuid4().hex}").publishing() as staging_dir:
            df = records.withColumn(
                "day", F.regexp_extract("archive_name", _ARCHIVE_DATE_PATTERN, 1)
            )
            df.write.options(**JSON_WRITE_OPTIONS).partitionBy("day").json(
                staging_dir.path
            )
            polls.select("poll_id").write.parquet((staging_dir / "_polls/ids").path)

    def read(self) -> DataFrame:
        return self._scan().drop("day")

    def find(self, archive_name: str, poll_id: int) -> DataFrame:
        """Return the records of one poll, scanning only its day partition."""
        day = F.regexp_extract(F.lit(archive_name), _ARCHIVE_DATE_PATTERN, 1)
        poll_filter = (F.col("archive_name") == archive_name) & (
            F.col("poll_id") == poll_id
        )
        return self._scan().filter((F.col("day") == day) & poll_filter).drop("day")

    def _scan(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self.spark, [], _RECORD)
        return self.spark.read.schema(_RECORD).json(self.folder.path).drop("load_id")

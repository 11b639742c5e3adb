"""Shared pieces of the streaming jobs: triggers and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ..files import remove_folder

# Process what has landed, then stop; a live deployment passes processingTime.
DEFAULT_TRIGGER = {"availableNow": True}


def start(writer: DataStreamWriter, path: str | None, trigger: dict) -> StreamingQuery:
    writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def batch_path(path: str, batch_id: int) -> str:
    """The folder of one micro-batch's rows."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def idempotent_batch_write(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing any earlier
    attempt of the same batch, so a batch replayed after a failure leaves one
    copy. Readers see a ``batch_id`` column."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(path, batch_id))


class BatchState:
    """Rows that a stream carries from one micro-batch to the next, as a folder for each
    batch. A batch that is replayed starts from the same rows again. Folders that this run
    has written go once two newer ones are there."""

    def __init__(self, path: str, schema: StructType | str):
        self.path, self.schema, self.written = path, schema, []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before ``batch_id`` left; nothing for the first one."""
        if not batch_id:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(batch_path(self.path, batch_id - 1))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Keep ``rows`` for the next batch, and return them as written."""
        spark = rows.sparkSession
        idempotent_batch_write(rows, self.path, batch_id)
        self.written.append(batch_id)
        if len(self.written) > 2:
            remove_folder(spark, batch_path(self.path, self.written.pop(0)))
        return spark.read.schema(self.schema).parquet(batch_path(self.path, batch_id))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query with an ``availableNow`` trigger and raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")

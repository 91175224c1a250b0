"""Feeding a stored log to a file stream in arrival order.

The collector lands the action log as files; the streaming jobs read that
landing folder with a file source and keep their progress in a checkpoint. To
rebuild the streamed tables from a stored log (a new job, a changed rule, a lost
output), the log is replayed: it is split by arrival time into chunks, and each
chunk is landed and then consumed by one ``availableNow`` run of the stream.
Every run is a stop and a restart from the checkpoint, so a replay also proves
that restarts neither lose nor repeat rows.

The split is one parallel write partitioned by chunk; landing a chunk reads only
its partition. Nothing passes through the driver except the list of chunk
numbers (the arrival span divided by the chunk length).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.columns import col

MICROS_PER_HOUR = 3_600_000_000
CHUNK_COLUMN = "arrival_chunk"
# Most rows of a staged file. A log in time order has each chunk in one or two of its own
# files; cut into smaller ones, a chunk is read by many tasks.
STAGED_FILE_ROWS = 500_000


def arrival_chunk(arrival, chunk_hours: int):
    """Number of the arrival chunk of a timestamp: whole chunks since the epoch."""
    return F.floor(F.unix_micros(col(arrival)) / F.lit(chunk_hours * MICROS_PER_HOUR)).cast("bigint")


class ArrivalReplay:
    """A stored table, split by arrival time, landed chunk by chunk into ``landing``.

    ``root`` is a new folder on shared storage; the replay writes ``staged``,
    ``landing`` and ``checkpoints`` below it.
    """

    def __init__(self, spark: SparkSession, table: DataFrame, root: str, arrival: str = "ingest_ts",
                 chunk_hours: int = 24 * 7):
        if chunk_hours <= 0:
            raise ValueError("chunk_hours must be positive")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = table.schema
        self.staged = f"{self.root}/staged"
        self.landing = f"{self.root}/landing"
        (table.withColumn(CHUNK_COLUMN, arrival_chunk(arrival, chunk_hours))
         .write.mode("errorifexists").option("maxRecordsPerFile", STAGED_FILE_ROWS).partitionBy(CHUNK_COLUMN).parquet(self.staged))
        staged = spark.read.parquet(self.staged)
        self.chunks = [r[0] for r in staged.select(CHUNK_COLUMN).distinct().orderBy(CHUNK_COLUMN).collect()]
        self.landed = 0

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def stream(self) -> DataFrame:
        """The landing folder as a streaming DataFrame with the table's schema."""
        return self.spark.readStream.schema(self.schema).parquet(self.landing)

    def land_next(self) -> bool:
        """Land the next chunk; False when every chunk is landed."""
        if self.landed >= len(self.chunks):
            return False
        chunk = self.chunks[self.landed]
        rows = self.spark.read.parquet(self.staged).filter(F.col(CHUNK_COLUMN) == F.lit(chunk)).drop(CHUNK_COLUMN)
        rows.write.mode("append").parquet(self.landing)
        self.landed += 1
        return True

    def run(self, writer: Callable[[DataFrame], DataStreamWriter], name: str, chunks: int | None = None) -> int:
        """Land chunks and run the stream built by ``writer`` once per landed chunk,
        each run an ``availableNow`` trigger resumed from the same checkpoint.
        Lands every remaining chunk unless ``chunks`` caps this call; returns the
        number of runs. A failed run raises and stops the replay."""
        runs = 0
        while (chunks is None or runs < chunks) and self.land_next():
            query = (writer(self.stream()).option("checkpointLocation", self.checkpoint(name))
                     .trigger(availableNow=True).start())
            query.awaitTermination()
            runs += 1
        return runs

"""Shared streaming job utilities: checkpointing, an inbox file source, and historical replay."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from runframe.schemas import to_ddl
from runframe.settings import DEFAULT_SETTINGS, Settings
from runframe.sinks import filesystem
from runframe.sinks.scratch import new_folder
from runframe.sources.deliveries import delivery_number
from runframe.sources.tables import INPUT_SCHEMAS, read_table

FILES_PER_BATCH = 10_000
REPLAY_DELIVERIES = 3


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint in `folder`.

    `source` is the name of the input table that the job consumes.
    """

    source: ClassVar[str] = "run_records"

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULT_SETTINGS

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with an optional trigger, such as `processingTime="1 minute"`."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.absorb(batch_df)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def read_inbox(spark: SparkSession, inbox_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from `inbox_dir` using an input table's schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(inbox_dir)


def replay(
    job: StreamJob, df: DataFrame, delivery_col: Column, n_deliveries: int
) -> DataFrame:
    """Backfill a job from stored rows, one delivery at a time, and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = job.spark
    replay_dir = new_folder(job.spark, "replay")
    pending_dir = f"{replay_dir}/pending"
    inbox_dir = f"{replay_dir}/inbox"
    df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        pending_dir
    )
    filesystem.make_folder(spark, inbox_dir)
    for delivery in range(n_deliveries):
        if filesystem.exists(spark, f"{pending_dir}/delivery={delivery}"):
            filesystem.move(
                spark, f"{pending_dir}/delivery={delivery}", f"{inbox_dir}/{delivery}"
            )
        job.catch_up(read_inbox(spark, inbox_dir, job.source))
    return job.result()


def replay_uploads(job: StreamJob, data_dir: str) -> DataFrame:
    """Backfill a job from the stored uploads in arrival order."""
    uploads_df = read_table(job.spark, data_dir, job.source)
    arrival_time = expr("bigint(received_at - timestamp_ntz'1970-01-01')")
    delivery_col = delivery_number(uploads_df, arrival_time, REPLAY_DELIVERIES)
    return replay(job, uploads_df, delivery_col, REPLAY_DELIVERIES)

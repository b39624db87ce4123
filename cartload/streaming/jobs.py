"""Run streaming jobs with an available-now or processing-time trigger."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartload.session import apply_defaults, default_settings
from cartload.sources import files
from cartload.sources.lake import ZONE_WRITER_SETTINGS

# State is never evicted, so store it on disk. Tracking its row count would cost a read per write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its sink, checkpointed under ``folder`` so the job can resume.

    No job sets a watermark: orders can be redelivered months later and must still be counted.

    Attributes:
        read: Returns the job's current stored output.
        sink_settings: Session config that must stay set while the job runs, because a file sink
            reads it on every micro-batch.
    """

    rows: DataFrame
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    sink_settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def appending(cls, df: DataFrame, folder: str, *partition_by: str) -> "StreamJob":
        """Create a job that appends ``df`` to a Parquet sink with exactly-once semantics."""
        path = files.join(folder, "rows")
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )

        def read_output() -> DataFrame:
            return (
                df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
            )

        return cls(df, writer, folder, read_output, ZONE_WRITER_SETTINGS)

    @classmethod
    def updating(
        cls,
        df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], object],
        read_output: Callable[[], DataFrame],
    ) -> "StreamJob":
        """Create a job that passes each micro-batch's updated rows and ID to ``write_batch``.

        A micro-batch may be replayed, so ``write_batch`` must be idempotent.
        """
        return cls(
            df,
            df.writeStream.outputMode("update").foreachBatch(write_batch),
            folder,
            read_output,
        )

    def catch_up(self) -> DataFrame:
        """Process all files added since the last run, then stop and return the stored output."""
        with default_settings(self.rows.sparkSession, self.sink_settings):
            self._start(availableNow=True).awaitTermination()
        return self.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start polling for new files every ``interval``. Sink settings stay set on the session."""
        apply_defaults(self.rows.sparkSession, self.sink_settings)
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        writer = self.writer.trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        )
        # A query copies the session config at startup, so these settings are only needed here.
        with default_settings(self.rows.sparkSession, _STATE_SETTINGS):
            return writer.start()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot
    key does not overload one task. ``current_timestamp`` is constant within a micro-batch, so a
    key is new if and only if its minimum and maximum timestamps are equal.
    """
    timestamped_df = df.withColumn("_arrival", F.current_timestamp())
    is_new = (F.min("_arrival") == F.max("_arrival")).alias("_is_new")
    return timestamped_df.groupBy(*keys).agg(is_new).filter("_is_new").drop("_is_new")

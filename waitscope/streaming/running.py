"""Read landing folders as streams and run streaming queries that write to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from waitscope.operators.checkpoints import checkpoint
from waitscope.sources.splits import read_with_small_splits
from waitscope.streaming.batch_log import BatchLog

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, **options
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, using an explicit schema.

    ``options`` are passed to Spark's file source. Set ``maxBytesPerTrigger`` to split a backlog
    into micro-batches.
    """

    def read(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(folder)

    return read_with_small_splits(spark, read)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the rest and propagate the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamTarget:
    """A streaming job's trigger settings and shared root folder for tables and checkpoints.

    With an ``interval`` such as ``"5 minutes"``, the job keeps polling; otherwise it processes the
    available data and stops. Each state partition adds overhead to every micro-batch, and their
    count is fixed on first start, so ``shuffle_partitions`` can override the session's value,
    which is sized for full loads.
    """

    root: str
    interval: str | None = None
    shuffle_partitions: int | None = None

    def table(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append a stream to a Parquet table. The sink's commit log ensures exactly-once writes."""
        writer = df.writeStream.format("parquet").option("path", self.table(name))
        return self._start(df.sparkSession, name, writer.partitionBy(*partition_by))

    def keep_current(
        self, name: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Write each micro-batch's updated aggregate rows to a changelog read by ``current``."""
        changelog = self._changes(name, keys)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch even on replay, since evaluating it updates the state store.
            changelog.add(
                checkpoint(batch_df).withColumn("batch", F.lit(batch_id)), batch_id
            )

        writer = agg_df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(agg_df.sparkSession, name, writer)

    def current(self, spark: SparkSession, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key from a table written by ``keep_current``."""
        return self._changes(name, keys).read(spark).drop("batch")

    def for_each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``write_batch``. Batches may replay after a crash."""
        return self._start(
            df.sparkSession, name, df.writeStream.foreachBatch(write_batch)
        )

    def _changes(self, name: str, keys: Sequence[str]) -> BatchLog:
        def get_latest_records(df: DataFrame) -> DataFrame:
            latest_row = F.max_by(F.struct(*df.columns), "batch").alias("row")
            return df.groupBy(*keys).agg(latest_row).select("row.*")

        return BatchLog(self.table(name), get_latest_records)

    def _start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.root}/progress/{name}"
        # A query copies the session config on start, so the original can be restored immediately.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, self.shuffle_partitions or original_partitions
        )
        try:
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

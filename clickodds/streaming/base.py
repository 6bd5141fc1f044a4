"""Base classes that manage a streaming job's output directory, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickodds.schema import LABELLED_LOG_SCHEMA, to_ddl
from clickodds.sources.batch_tables import AppendTable, KeyedTable
from clickodds.sources.scratch import scratch_scope

# Small enough to broadcast a micro-batch's keys when joining with the stored state.
BATCH_BYTES = 2**24
# State never expires, so keep it off-heap in RocksDB unless the session is configured otherwise.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A restartable streaming job with exactly-once semantics."""

    input_types: Mapping[str, str] = LABELLED_LOG_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def watch(self, input_dir: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Stream the Parquet files that arrive under ``input_dir``, using the declared schema.

        A backlog is read oldest first, in batches of ``batch_bytes``, or in one batch if None.
        """
        reader = self.spark.readStream.schema(to_ddl(self.input_types))
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(input_dir, recursiveFileLookup=True)

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        for key, value in ROCKSDB_STATE_CONFIG.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        return [
            writer.option("checkpointLocation", f"{self.output}/progress/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self._writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by sink name."""


class AggregateJob(StreamJob):
    """Keeps an aggregate in Spark's state store, and upserts the groups that each batch changes.

    Spark pre-aggregates each batch before the shuffle, so hot keys do not cause skew.
    There is no watermark, so late data is never dropped.
    """

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/table", self.keys)

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def _writers(self, stream):
        writer = self._aggregate(stream).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(self._upsert)}

    def _upsert(self, updates_df: DataFrame, batch: int) -> None:
        if self.table.has(batch):
            # The batch is already committed, but Spark must evaluate it to update the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updates_df, batch)


class AppendJob(StreamJob):
    """Transforms each micro-batch with batch operators and appends the result exactly once."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = AppendTable(spark, f"{output}/table")

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _derive(self, rows: DataFrame, batch: int) -> DataFrame:
        """Return the rows to append for a batch. The same batch may be retried after a restart."""

    def _writers(self, stream):
        return {"table": stream.writeStream.foreachBatch(self._append)}

    def _append(self, rows: DataFrame, batch: int, **metadata: Any) -> None:
        if not self.table.has(batch):
            with scratch_scope():
                self.table.append(self._derive(rows, batch), batch, **metadata)

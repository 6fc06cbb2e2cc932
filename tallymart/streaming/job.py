"""Shared components for streaming jobs: file sources, checkpointing and running aggregate tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymart.session import materialize, session_settings
from tallymart.sources.tables import StoredTable

# Defaults, applied unless set on the session. RocksDB keeps state on disk rather than on the heap, so it can grow
# with the data. State row counting is disabled because it costs a read per write. No job here emits output when
# only the watermark advances, so no-data micro-batches are disabled.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that ingests every new file exactly once.

    By default Spark ignores files whose modification time is over a week old. Without recursive lookup, it also
    lists a batch's files twice if one of their directory names contains a glob character.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``folder``, oldest file first."""
    reader = file_stream_reader(spark).schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. The tables and checkpoints under ``location`` must be moved or reset together.

    With a trigger ``interval`` such as '1 minute', the job keeps running. Otherwise it processes the available data
    and stops, which suits scheduled runs. Batch IDs serve as load numbers, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        self.spark = spark
        self.location = location
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and block until it terminates."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.location, name, schema, partition_by
        ).create()

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        defaults = {
            key: value
            for key, value in STREAM_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        with session_settings(self.spark, defaults):
            return writer.option("checkpointLocation", self._checkpoint(name)).start()

    def _checkpoint(self, name: str) -> str:
        return f"{self.location}/_checkpoints/{name}"

    def _launch_together(
        self,
        name: str,
        streams: Sequence[DataFrame],
        process_batch: Callable[..., None],
        output_mode: str,
        stateful: bool = True,
    ) -> StreamingQuery:
        """Run ``streams`` as one query, passing ``process_batch`` each stream's micro-batch, then the batch ID."""
        wrapped_streams = [
            df.select(struct("*").alias(f"stream_{index}"))
            for index, df in enumerate(streams)
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), wrapped_streams
        )

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating the batch updates the state store, so evaluate it exactly once, even on replay.
            df = materialize(batch_df) if stateful else batch_df
            process_batch(
                *[
                    df.where(isnotnull(column)).select(f"{column}.*")
                    for column in df.columns
                ],
                batch_id,
            )

        return self._launch(
            name,
            combined_df.writeStream.outputMode(output_mode).foreachBatch(
                dispatch_batch
            ),
        )

    def _launch_append(self, df: DataFrame, table: StoredTable) -> StreamingQuery:
        """Stream into ``table`` through Spark's file sink, whose metadata log guarantees exactly-once output."""
        writer = (
            df.select(*table.schema.names)
            .writeStream.format("parquet")
            .option("path", table.path)
        )
        return self._launch(table.name, writer)


class MicroBatchJob(StreamJob):
    """A job that runs each micro-batch as a batch query, so adaptive query execution can split skewed joins."""

    name: str

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows and batch ID."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._launch(self.name, stream.writeStream.foreachBatch(self.process))]


class StatefulMicroBatchJob(StreamJob):
    """A micro-batch job that tracks keys in Spark's state store, so a batch never scans the full history."""

    name: str

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` by key. Map-side partial aggregation keeps the shuffle small even with a hot key."""

    @abstractmethod
    def process(self, batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, given the cumulative aggregates for its keys in ``state_df``."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [
            self._launch_together(
                self.name, [stream, self.summarise(stream)], self.process, "update"
            )
        ]

    def _first_seen(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the aggregates for keys first seen in this batch. The aggregation must include a row count."""
        return state_df.intersect(self.summarise(batch_df))


class RunningAggregates:
    """A small table of sums or other aggregates by ``keys``, updated incrementally by every micro-batch.

    The table is double-buffered: each batch reads the copy written by the previous batch and overwrites the other.
    A replay therefore sees the same input, and the cost of a batch does not grow with the number of earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        agg_func: Callable[[str], Column] = F.sum,
    ):
        self._published = StoredTable(spark, location, name, schema).create()
        self._copies = [
            StoredTable(
                spark, f"{location}/_totals", f"{name}_{index}", schema
            ).create()
            for index in (0, 1)
        ]
        self._keys = keys
        self._totals = [
            agg_func(name).alias(name) for name in schema.names if name not in keys
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Return the aggregates as of the start of ``batch_id``, which must be the current batch."""
        return self._copies[(batch_id - 1) % 2].read()

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Merge a batch's signed deltas into the aggregates. Must be called for every batch, in order."""
        previous_df = self.before(batch_id)
        target_table = self._copies[batch_id % 2]
        target_table.replace(
            previous_df.union(deltas_df.select(*previous_df.columns))
            .groupBy(*self._keys)
            .agg(*self._totals)
        )
        self._published.replace(target_table.read())

    def read(self) -> DataFrame:
        return self._published.read()

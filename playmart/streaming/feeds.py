"""Utilities for reading file streams and writing them to micro-batch sinks."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.functions.times import spans
from playmart.session import new_scratch_path, prepare, with_setting
from playmart.sources.filesystem import FileSystem

# Writes one micro-batch. Must be idempotent, since the same rows may be delivered again.
Sink = Callable[[DataFrame], None]

POLL_INTERVAL = "5 minutes"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@runtime_checkable
class StatefulSink(Protocol):
    """A sink that first applies a stateful transformation backed by Spark's state store."""

    def with_state(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation and return the stream that feeds the sink."""


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in ``input_dir`` as a streaming DataFrame with an explicit schema."""
    reader = prepare(spark).readStream.schema(schema).format(file_format)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(input_dir)


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that writes a micro-batch to ``sink`` every ``interval``.

    Without an interval, the query processes all available data and stops. On restart, Spark
    resumes from ``checkpoint_path`` and replays the uncommitted batch. Sinks are idempotent, so
    this gives exactly-once semantics.

    A new query uses one state partition per core, because every batch commits every partition.
    """
    spark = stream_df.sparkSession
    shuffle_partitions = state_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams. Without it, the sink's
        # writes are not rebalanced and every task writes a file to every table partition.
        with (
            with_setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"),
            with_setting(
                batch_df.sparkSession, _SHUFFLE_PARTITIONS_CONF, shuffle_partitions
            ),
        ):
            sink(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    if isinstance(sink, StatefulSink):
        stream_df = sink.with_state(stream_df)
        state_partitions = str(spark.sparkContext.defaultParallelism)
    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_path
    )
    with with_setting(spark, _SHUFFLE_PARTITIONS_CONF, state_partitions):
        return writer.trigger(**trigger).start()


def replay(df: DataFrame, arrival_col: str, sink: Sink, num_batches: int) -> None:
    """Backfill ``sink`` by replaying a static DataFrame as a stream in ``arrival_col`` order.

    The data is split into ``num_batches`` batches of roughly equal size. For each batch, the query
    resumes from its checkpoint, processes the available data and stops, like a scheduled job.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    quantiles = [i / num_batches for i in range(num_batches)]
    lower_bounds = df.agg(percentile_approx(arrival_col, quantiles)).first()[0] or []
    for batch_filter in spans(arrival_col, lower_bounds[1:]):
        df.filter(batch_filter).write.mode("append").parquet(f"{scratch_dir}/inbox")
        stream_df = read_file_stream(spark, f"{scratch_dir}/inbox", df.schema)
        start(
            stream_df, sink, f"{scratch_dir}/checkpoint", interval=None
        ).awaitTermination()


@contextmanager
def running(spark: SparkSession, schema: StructType, sink: Sink) -> Iterator[Sink]:
    """Run a streaming query that writes to ``sink`` for the duration of a ``with`` block.

    Yields a function that publishes a DataFrame to the source and blocks until it is processed.
    """
    scratch_dir = new_scratch_path(spark, "feed")
    FileSystem(spark, scratch_dir).make_folder(f"{scratch_dir}/inbox")
    stream_df = read_file_stream(spark, f"{scratch_dir}/inbox/*", schema)
    query = start(
        stream_df, sink, f"{scratch_dir}/checkpoint", interval="200 milliseconds"
    )

    def publish_batch(df: DataFrame) -> None:
        # Stage the files and move them in together so that they form a single micro-batch.
        batch_id = uuid.uuid4().hex
        df.write.parquet(f"{scratch_dir}/{batch_id}")
        FileSystem(spark, scratch_dir).rename(
            f"{scratch_dir}/{batch_id}", f"{scratch_dir}/inbox/{batch_id}"
        )
        # Wait twice: the first call may return based on a file listing taken before the rename.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield publish_batch
    finally:
        query.stop()

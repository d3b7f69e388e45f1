"""Registry and launcher for streaming jobs that read files from an input directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import TABLE_SCHEMAS
from playmart.streaming import feeds, sinks


@dataclass(frozen=True)
class LiveJob:
    """A streaming job definition: the table that provides its input schema and its sink factory."""

    table: str
    sink: Callable[[SparkSession, str], feeds.Sink]


LIVE_JOBS = {
    "ingest": LiveJob("api_responses", sinks.ResponseIngest),
    "dedup": LiveJob("user_history", sinks.PlayDedup),
    "track_charts": LiveJob("user_history", sinks.LiveChart.of_tracks),
    "artist_charts": LiveJob("user_history", sinks.LiveChart.of_artists),
    "upsert": LiveJob("catalog_artists", sinks.ArtistUpsert),
    "recommend": LiveJob("user_history", sinks.NextTrackSuggestions),
}


def watch(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    *,
    interval: str | None = feeds.POLL_INTERVAL,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a job from ``LIVE_JOBS``. Jobs can share input and output directories."""
    job_spec = LIVE_JOBS[job]
    schema = TABLE_SCHEMAS[job_spec.table]
    stream_df = feeds.read_file_stream(
        spark, input_dir, schema, file_format, max_bytes_per_batch
    )
    sink = job_spec.sink(spark, output_dir)
    return feeds.start(stream_df, sink, f"{output_dir}/_progress/{job}", interval)

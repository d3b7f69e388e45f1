"""Classify, flatten, inspect and store landed API responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json

from playmart.functions.json_values import string_at
from playmart.functions.parsing import parse_count
from playmart.functions.text import joined
from playmart.functions.times import to_epoch_seconds, timestamp_ntz_literal
from playmart.jobs.raw_layer import RawLayer
from playmart.jobs.typed_layer import TypedLayer
from playmart.operators import payloads
from playmart.operators.payloads import once_each
from playmart.operators.tracks import get_latest_tracks
from playmart.operators.typed_records import PLAY_NAMES, SOURCE
from playmart.plans.defaults import RUN_TIME, resolve_output_dir
from playmart.sources.exports import write_snapshot
from playmart.sources.tables import InputTables


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed API response as a success or one of four failure types.

    An API can report an error with HTTP 200, so the body is checked too. One row per response.
    """
    classified = payloads.classify(InputTables(spark, data_dir)["api_responses"])
    return once_each(
        classified.select(
            "response_id", "source_name", "api_method", "outcome", "error_message"
        )
    )


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from each API method's response envelope.

    One row per record in a successful response. ``list_pos`` is kept because it is the chart rank.
    """
    responses = InputTables(spark, data_dir)["api_responses"].filter(
        payloads.http_succeeded()
    )
    return payloads.unwrap(once_each(responses)).select(
        "response_id",
        "api_method",
        "list_pos",
        string_at("record", "$.name").alias("item_name"),
        to_json("record").alias("record_json"),
    )


def extract_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed values from every payload by JSON path, without declaring a schema.

    One row per response. Missing values and type mismatches become null, so any payload can be
    queried.
    """
    extracted = payloads.extract_paths(
        InputTables(spark, data_dir)["api_responses"].select("response_id", "payload"),
        "payload",
        texts={"artist_name": "artist.name", "first_tag": "artist.tags.tag[0].name"},
        integers={
            "playcount": "artist.stats.playcount",
            "followers": "artists.items[0].followers.total",
            "first_uts": "recenttracks.track[0].date.uts",
            "error_code": "error",
        },
    )
    return once_each(extracted)


def recent_tracks_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Flatten the plays in recent-track responses and export them as a snapshot.

    One row per response and play. Missing names and dates get defaults such as ``Unknown Album``.
    """
    plays = payloads.recent_tracks(InputTables(spark, data_dir)["api_responses"])
    output_path = resolve_output_dir(spark, output_dir)
    return write_snapshot(
        plays, output_path, "recent_tracks", to_epoch_seconds(run_time)
    )


def raw_layer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_loads: Sequence[datetime] = (datetime(2025, 1, 20),),
) -> DataFrame:
    """Load responses unchanged into the raw layer, and return each table's size per day.

    Loads the responses fetched before each cutoff in ``earlier_loads``, then runs a full load.
    """
    raw_layer = RawLayer(spark, resolve_output_dir(spark, output_dir))
    for responses in _split_load_batches(InputTables(spark, data_dir), earlier_loads):
        raw_layer.load_responses(responses)
    return raw_layer.daily_sizes()


def responses_to_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_loads: Sequence[datetime] = (datetime(2025, 1, 20),),
) -> DataFrame:
    """Parse the raw layer's listening responses into typed history and deduplicated plays.

    One row per play, from the first response containing it, with the catalogue id matched by name.
    ``daily_elt`` adds these plays to the polled history if given this ``output_dir`` as its
    ``typed_dir``. ``earlier_loads`` works as in ``raw_layer_load`` and does not affect the result.
    """
    tables = InputTables(spark, data_dir)
    typed_layer = TypedLayer(spark, resolve_output_dir(spark, output_dir))
    for responses in _split_load_batches(tables, earlier_loads):
        typed_layer.raw_layer.load_responses(responses)
        typed_layer.load_plays(get_latest_tracks(tables["raw_tracks"]))
    plays = typed_layer.table("response_plays").read()
    return plays.select(
        *SOURCE, "user_id", "played_at", "track_id", *PLAY_NAMES, "fetched_at"
    )


def responses_to_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Parse the raw layer's artist responses from both sources into the two typed artist tables.

    Returns every stored artist record, flattened, with its target table and source response.
    ``daily_elt`` reads the tables if given this ``output_dir`` as its ``typed_dir``.
    """
    typed_layer = TypedLayer(spark, resolve_output_dir(spark, output_dir))
    typed_layer.raw_layer.load_responses(InputTables(spark, data_dir)["api_responses"])
    typed_layer.load_artists(run_time)
    profiles, catalog_artists = (
        typed_layer.table(name).read().withColumn("target_table", lit(name))
        for name in ("artist_profiles", "catalog_artists")
    )
    return profiles.unionByName(catalog_artists, allowMissingColumns=True).select(
        "response_id",
        "list_pos",
        "target_table",
        "fetched_at",
        coalesce("mbid", "artist_id").alias("source_id"),
        "artist_name",
        parse_count("stats.listeners").alias("listeners"),
        parse_count("stats.playcount").alias("playcount"),
        col("followers.total").alias("followers"),
        "popularity",
        joined(coalesce("tags.tag.name", "genres")).alias("tags"),
        col("bio.summary").alias("bio_summary"),
    )


def responses_to_charts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw layer's API chart responses into named snapshots, one row per entry.

    If a chart has two responses in the same second, the later one is kept. ``snapshot_diff`` and
    ``snapshot_as_of`` read the snapshots if given this ``output_dir`` as their ``typed_dir``.
    """
    typed_layer = TypedLayer(spark, resolve_output_dir(spark, output_dir))
    typed_layer.raw_layer.load_responses(InputTables(spark, data_dir)["api_responses"])
    typed_layer.load_charts()
    return typed_layer.table("chart_polls").read()


def _split_load_batches(
    tables: InputTables, earlier_loads: Sequence[datetime]
) -> list[DataFrame]:
    responses = tables["api_responses"]
    earlier_batches = [
        responses.filter(col("fetched_at") < timestamp_ntz_literal(cutoff))
        for cutoff in earlier_loads
    ]
    return [*earlier_batches, responses]

"""Deduplicate, flatten and reconcile artist data from two services.

The primary source provides *profiles* and the secondary source provides *records*. Both are polled
repeatedly. They have no common id, so the normalised artist name is used as the join key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    sort_array,
    when,
)

from playmart.functions.columns import to_one_based
from playmart.functions.numbers import null_to_zero
from playmart.functions.parsing import parse_count
from playmart.functions.text import has_text, joined, name_key, name_keys, blank_to_null
from playmart.operators.components import find_connected_components
from playmart.operators.joins import lookup_join, union_all
from playmart.operators.ranking import first_by, latest_by
from playmart.session import checkpoint

PROFILE_VERSION = ("fetched_at", "profile_id")
RECORD_VERSION = ("fetched_at", "record_id")


def with_artist_key(df: DataFrame) -> DataFrame:
    """Drop rows without an ``artist_name`` and add the normalised name as ``artist_key``."""
    return df.filter(has_text("artist_name")).withColumn(
        "artist_key", name_key("artist_name")
    )


def get_latest_profiles_by_name(profiles: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest profile for each artist key."""
    return latest_by(
        with_artist_key(profiles), ["artist_key"], PROFILE_VERSION, *aggregates
    )


def get_latest_records_by_name(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record for each artist key."""
    return latest_by(
        with_artist_key(records), ["artist_key"], RECORD_VERSION, *aggregates
    )


def get_latest_records_by_id(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record for each artist id."""
    return latest_by(records, ["artist_id"], RECORD_VERSION, *aggregates)


def get_latest_profiles_by_identity(profiles: DataFrame) -> DataFrame:
    """Return the latest profile per ``artist_ref``: the id if present, else the normalised name."""
    id_ref = concat(lit("id:"), blank_to_null("mbid"))
    name_ref = concat(lit("name:"), name_key("artist_name"))
    identifiable = profiles.filter(has_text("mbid") | has_text("artist_name"))
    keyed = identifiable.withColumn("artist_ref", coalesce(id_ref, name_ref))
    return latest_by(
        keyed, ["artist_ref"], PROFILE_VERSION, count("*").alias("version_count")
    )


def extract_record_metrics(records: DataFrame) -> DataFrame:
    """Select the flattened metrics stored in the current artists table."""
    followers = col("followers.total").alias("followers")
    return records.select(
        "artist_id", "record_id", "fetched_at", "artist_name", "popularity", followers
    )


def tag_keys(*tag_columns: str) -> Column:
    """Merge one or more nullable arrays of tag names into sorted, distinct, normalised keys."""
    return sort_array(array_distinct(concat(*map(name_keys, tag_columns))))


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten each profile into numeric statistics, tag names, large image URL and biography."""
    large_images = F.filter(
        "image", lambda image: (image["size"] == "large") & has_text(image["url"])
    )
    return profiles.select(
        "profile_id",
        "artist_name",
        nullif("mbid", lit("")).alias("mbid"),
        parse_count("stats.listeners").alias("listeners"),
        parse_count("stats.playcount").alias("playcount"),
        joined(F.filter("tags.tag.name", has_text)).alias("tags"),
        get(large_images, 0)["url"].alias("image_url"),
        col("bio.summary").alias("bio_summary"),
        col("bio.content").alias("bio_content"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Explode records by genre, keeping the widest image. ``genre_pos`` is 0 without genres."""
    max_width = array_max("images.width")
    widest_image = get(
        F.filter("images", lambda image: image["width"].eqNullSafe(max_width)), 0
    )
    return (
        records.withColumn(
            "images", F.filter("images", lambda image: image["url"].isNotNull())
        )
        .withColumn("image", widest_image)
        .select("*", posexplode_outer("genres").alias("place", "genre"))
        .select(
            "record_id",
            null_to_zero(to_one_based("place")).alias("genre_pos"),
            "genre",
            "artist_id",
            "artist_name",
            "popularity",
            col("followers.total").alias("followers"),
            col("external_urls.web").alias("web_url"),
            col("image.url").alias("image_url"),
            col("image.width").alias("image_width"),
        )
    )


def reconcile(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Full outer join both sources' latest rows by artist key, flagging keys with multiple ids."""

    def has_multiple(ids: Column) -> Column:
        return (F.min(ids) != F.max(ids)).eqNullSafe(True)

    primary = get_latest_profiles_by_name(
        profiles, has_multiple(blank_to_null("mbid")).alias("several_mbids")
    )
    secondary = get_latest_records_by_name(
        records, has_multiple(col("artist_id")).alias("several_ids")
    )
    presence = (
        when(isnull("record_id"), "primary_only")
        .when(isnull("profile_id"), "secondary_only")
        .otherwise("both")
    )
    return primary.join(secondary, "artist_key", "full").select(
        "artist_key",
        presence.alias("presence"),
        blank_to_null("mbid").alias("mbid"),
        parse_count("stats.listeners").alias("listeners"),
        "artist_id",
        col("followers.total").alias("followers"),
        joined(tag_keys("tags.tag.name", "genres")).alias("tags"),
        greatest("several_mbids", "several_ids").alias("is_ambiguous"),
    )


def coalesce_sources(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return each key's row from the first source that has one, recorded in ``source_used``.

    Each source must have at most one row per key. Columns missing from a source are null.
    """
    candidates = union_all(
        df.withColumns({"source_used": lit(name), "_priority": lit(priority)})
        for priority, (name, df) in enumerate(sources.items())
    )
    return first_by(candidates, keys, ["_priority"]).drop("_priority")


def enrich_played_artists(
    history: DataFrame, profiles: DataFrame, records: DataFrame
) -> DataFrame:
    """Enrich played artists from the first source with an audience count, or use a placeholder."""
    played_keys = with_artist_key(history.select("artist_name").distinct()).select(
        "artist_key"
    )
    played_keys = played_keys.distinct()

    def get_candidates(
        df: DataFrame, version_columns: Sequence[str], audience: Column
    ) -> DataFrame:
        valid_df = with_artist_key(df.filter(audience.isNotNull())).withColumn(
            "audience", audience
        )
        return latest_by(valid_df, ["artist_key"], version_columns).select(
            "artist_key",
            col(version_columns[-1]).alias("source_row_id"),
            "artist_name",
            "audience",
        )

    sources = {
        "primary": get_candidates(
            profiles, PROFILE_VERSION, parse_count("stats.listeners")
        ),
        "secondary": get_candidates(records, RECORD_VERSION, col("followers.total")),
        "synthetic": played_keys.withColumn("artist_name", col("artist_key")),
    }
    enriched = coalesce_sources(sources, ["artist_key"]).join(
        played_keys, "artist_key", "left_semi"
    )
    return enriched.select(
        "artist_key", "source_used", "source_row_id", "artist_name", "audience"
    )


def find_identity_groups(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Assign each artist key to a group of keys transitively connected by shared source ids."""

    def get_key_id_pairs(df: DataFrame, id_column: str) -> DataFrame:
        source_id = concat(lit(f"{id_column}:"), blank_to_null(id_column))
        return with_artist_key(df).select("artist_key", source_id.alias("source_id"))

    pairs = checkpoint(
        get_key_id_pairs(profiles, "mbid")
        .unionByName(get_key_id_pairs(records, "artist_id"))
        .distinct()
    )
    # Connect each id's keys to its minimum key to avoid generating all pairwise edges.
    with_id = pairs.filter(isnotnull("source_id"))
    min_keys = with_id.groupBy("source_id").agg(
        F.min("artist_key").alias("smallest_key")
    )
    edges = lookup_join(with_id, min_keys, ["source_id"], "inner").select(
        "artist_key", "smallest_key"
    )

    members = find_connected_components(edges).toDF("artist_key", "group_key")
    non_root_counts = members.groupBy("group_key").agg(
        count("*").alias("other_members")
    )
    grouped = (
        pairs.select("artist_key")
        .distinct()
        .join(members, "artist_key", "left")
        .withColumn("group_key", coalesce("group_key", "artist_key"))
    )
    return lookup_join(grouped, non_root_counts, ["group_key"]).select(
        "artist_key",
        "group_key",
        (null_to_zero("other_members") + 1).alias("group_size"),
    )

"""Artist master data: flatten and reconcile the primary and secondary sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.operators import artists
from playmart.sources.tables import InputTables


def flatten_artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each polled profile from the primary source into one row.

    Counts are cast to numbers, tag names are joined by ``|``, and the large image URL is extracted.
    """
    return artists.flatten_profiles(InputTables(spark, data_dir)["artist_profiles"])


def flatten_catalog_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each polled record from the secondary source into one row per genre.

    A record without genres still produces one row, so grouping by genre does not drop artists.
    """
    return artists.flatten_records(InputTables(spark, data_dir)["catalog_artists"])


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the primary source, keeping the latest profile for each artist.

    Many profiles have no id, so those are identified by name key. ``version_count`` is the number
    of polled versions.
    """
    return artists.get_latest_profiles_by_identity(
        InputTables(spark, data_dir)["artist_profiles"]
    ).select(
        "artist_ref",
        "profile_id",
        "fetched_at",
        "artist_name",
        col("stats.listeners").alias("listeners_text"),
        "version_count",
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each played artist with an audience count from the first source that has one.

    The fallback order is the primary source (regardless of record age), the secondary source, then
    a synthetic row with a null count. ``source_used`` records which was selected.
    """
    tables = InputTables(spark, data_dir)
    return artists.enrich_played_artists(
        tables["user_history"], tables["artist_profiles"], tables["catalog_artists"]
    )


def reconcile_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the artists from both sources, returning one row per name key.

    The sources share no id, and a name may match several artists; ``is_ambiguous`` flags those.
    """
    tables = InputTables(spark, data_dir)
    return artists.reconcile(tables["artist_profiles"], tables["catalog_artists"])


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist names into connected components, linking names that share an id.

    Returns one row per name key, with its group's smallest key and size. Links are transitive and
    may span both sources.
    """
    tables = InputTables(spark, data_dir)
    return artists.find_identity_groups(
        tables["artist_profiles"], tables["catalog_artists"]
    )

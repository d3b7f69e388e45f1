"""Batch substring search using only equi-joins.

Comparing every query with every name would be quadratic. Instead, candidate substrings are
extracted from each name and joined to the queries:

1. A query's *anchor* is its first ``ANCHOR_WIDTH`` characters. Each distinct anchor maps to the
   lengths of the queries that have it.
2. Wherever an anchor occurs in a name, a substring of each of those lengths is extracted.
3. A substring that equals a full query is a match.

Both joins match at most one row per key, so the work per name does not grow with the query count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    left,
    lit,
    posexplode,
    position,
    regexp_extract_all,
    sequence,
    substring,
    when,
)

from playmart.functions.text import has_text, name_key
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.operators.tracks import popularity_order
from playmart.session import checkpoint_to_parquet, get_task_count

ANCHOR_WIDTH = 4
MATCH_TYPES = ("exact", "prefix", "substring")


def search(
    requests: DataFrame, items: DataFrame, id_column: str, name_column: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` items per request whose name key contains the normalized query.

    Exact matches rank first, then prefix matches, then other substring matches, each ordered by
    popularity. Wildcards are not supported. Duplicate queries are searched once.
    """
    queries = requests.filter(has_text("query_text")).select(
        "request_id", name_key("query_text").alias("text")
    )
    names = items.filter(has_text(name_column)).select(
        id_column, name_column, "popularity", name_key(name_column).alias("name")
    )
    names = names.repartition(get_task_count(items.sparkSession), id_column)
    name, text = col("name"), col("text")
    match_priority = when(name == text, 0).when(name.startswith(text), 1).otherwise(2)
    matches = _join_on_substring(names, queries.select("text")).withColumn(
        "closeness", match_priority
    )
    top_matches = top_k(
        matches,
        ["text"],
        ["closeness", *popularity_order(id_column)],
        limit,
        "match_rank",
    )
    match_type = get(lit(list(MATCH_TYPES)), col("closeness")).alias("match_type")
    return lookup_join(queries, top_matches, ["text"], "inner").select(
        "request_id", "match_rank", id_column, name_column, match_type
    )


def resolve_best_match(
    requests: DataFrame, items: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Return the best match for each request, or nulls if there is none."""
    best_matches = search(requests, items, id_column, name_column, limit=1).drop(
        "match_rank"
    )
    return requests.select("request_id").join(best_matches, "request_id", "left")


def _join_on_substring(names: DataFrame, queries: DataFrame) -> DataFrame:
    """Join each row of ``names`` once to each distinct ``text`` that its ``name`` contains."""
    queries = checkpoint_to_parquet(queries.distinct())
    by_anchor = queries.groupBy(substring("text", 1, ANCHOR_WIDTH).alias("anchor"))
    anchors = checkpoint_to_parquet(
        by_anchor.agg(collect_set(F.length("text")).alias("lengths"))
    )

    ngrams = regexp_extract_all("name", lit(f"(?s)(?=(.{{1,{ANCHOR_WIDTH}}}))."), 1)
    candidate_anchors = (
        names.select("*", posexplode(ngrams).alias("offset", "ahead"))
        .withColumn("width", explode(sequence(lit(1), F.length("ahead"))))
        .withColumn("anchor", left("ahead", "width"))
    )
    start = col("offset") + 1
    length = col("length")
    substrings = (
        lookup_join(candidate_anchors, anchors, ["anchor"])
        .withColumn("length", explode("lengths"))
        .withColumn("text", substring("name", start, length))
        # Keep only the first occurrence of each full-length substring to avoid duplicate matches.
        .filter((F.length("text") == length) & (position("text", "name") == start))
    )
    return lookup_join(
        substrings.select(*names.columns, "text"), queries, ["text"], "left_semi"
    )

"""Brute-force DuckDB reference SQL for the queries in ``recommendations``."""

from playmart.plans.common_sql import (
    FEATURES_CTE,
    PLAYS_CTE,
    TRACKS_CTE,
    expand_audio_columns,
    key,
    build_neighbour_ctes,
)

# Depends on the CTEs from build_neighbour_ctes.
_CANDIDATES = """
candidates AS (
    SELECT * FROM (SELECT user_id, neighbour_id AS track_id, sum(similarity) AS score
                   FROM listens JOIN neighbours USING (track_id) GROUP BY user_id, neighbour_id)
    ANTI JOIN listens USING (user_id, track_id)
),
collaborative AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id)
               AS rec_rank,
           track_id, score
    FROM candidates QUALIFY rec_rank <= 10
)"""

# Depends on PLAYS_CTE and FEATURES_CTE.
_TASTE_VECTORS = f"""
tastes AS (
    SELECT user_id, [{expand_audio_columns("avg(z_{0})")}] AS taste
    FROM plays JOIN features USING (track_id)
    GROUP BY user_id HAVING list_dot_product(taste, taste) > 0
)"""


def _list_recommendations_sql(request_kind: str, track_lists_sql: str) -> str:
    return f"""
WITH {PLAYS_CTE}, {TRACKS_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY coalesce(s.playcount, 0) DESC,
                          popularity DESC NULLS LAST, track_id) AS rec_rank,
       track_id, coalesce(s.playcount, 0) AS playcount
FROM user_requests JOIN ({track_lists_sql}) ON list_key = {key("query_text")}
JOIN tracks USING (track_id) LEFT JOIN track_stats s USING (track_id)
ANTI JOIN plays USING (user_id, track_id)
WHERE kind = '{request_kind}' QUALIFY rec_rank <= 10
"""


def _min_max_scale(column: str) -> str:
    min_sql, max_sql = (
        f"{agg}({column}) OVER (PARTITION BY user_id)" for agg in ("min", "max")
    )
    return f"coalesce(({column} - {min_sql}) / nullif({max_sql} - {min_sql}, 0), 1)"


RECOMMEND_BY_GENRE = _list_recommendations_sql(
    "genre_recs", f"SELECT track_id, {key('genre')} AS list_key FROM tracks"
)

RECOMMEND_BY_ARTIST = _list_recommendations_sql(
    "artist_recs", "SELECT track_id, artist_key AS list_key FROM credits"
)

SIMILAR_TRACKS = f"""
WITH {TRACKS_CTE}, {FEATURES_CTE},
scored AS (
    SELECT request_id, b.track_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM user_requests JOIN vectors a ON a.track_id = query_text
    JOIN vectors b ON b.track_id <> a.track_id WHERE kind = 'similar'
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, track_id)
           AS sim_rank,
       track_id, similarity
FROM scored QUALIFY sim_rank <= 10
"""

_FIXED_Z_SCORE = """coalesce(CASE
    WHEN min({0}) FILTER (load_no = 1) OVER () < max({0}) FILTER (load_no = 1) OVER ()
    THEN ({0} - avg({0}) FILTER (load_no = 1) OVER ())
         / stddev_pop({0}) FILTER (load_no = 1) OVER () END, 0)"""

SIMILARITY_INDEX_UPKEEP = f"""
WITH loaded AS (
    SELECT 1 AS load_no, * FROM raw_tracks
    QUALIFY row_number() OVER (ORDER BY row_id) <= (4 * count(*) OVER () + 4) // 5
    UNION ALL SELECT 2, * FROM raw_tracks
),
audio AS (
    SELECT load_no, track_id, {expand_audio_columns("if(isfinite({0}), {0}, NULL) AS {0}")}
    FROM loaded WHERE track_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY load_no, track_id)
),
vectors AS (
    FROM (SELECT load_no, track_id, [{expand_audio_columns(_FIXED_Z_SCORE)}] AS v FROM audio)
    WHERE list_dot_product(v, v) > 0
),
scored AS (
    SELECT a.load_no, request_id, b.track_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM user_requests JOIN vectors a ON a.track_id = query_text
    JOIN vectors b ON b.load_no = a.load_no AND b.track_id <> a.track_id WHERE kind = 'similar'
)
SELECT load_no, request_id,
       row_number() OVER (PARTITION BY load_no, request_id
                          ORDER BY round(similarity, 9) DESC, track_id) AS sim_rank,
       track_id, similarity
FROM scored QUALIFY sim_rank <= 10
"""

# Exact nearest neighbours: the ground truth for similar_tracks_approx.
EXACT_SIMILAR_TRACKS = f"""
WITH {TRACKS_CTE}, {FEATURES_CTE},
scored AS (
    SELECT a.track_id, b.track_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON b.track_id <> a.track_id
)
SELECT track_id,
       row_number() OVER (PARTITION BY track_id ORDER BY round(similarity, 9) DESC, neighbour_id)
           AS sim_rank,
       neighbour_id, similarity
FROM scored QUALIFY sim_rank <= 10
"""

# Exact content-based recommendations, which recommend_content approximates.
EXACT_CONTENT_LISTS = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE}, {FEATURES_CTE}, {_TASTE_VECTORS},
scored AS (
    SELECT user_id, track_id, list_cosine_similarity(taste, v) AS score
    FROM tastes CROSS JOIN vectors ANTI JOIN plays USING (user_id, track_id)
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id) AS rec_rank,
       track_id, score
FROM scored QUALIFY rec_rank <= 10
"""

TRACK_NEIGHBOURS = f"""
WITH {PLAYS_CTE}, {build_neighbour_ctes("plays")}
SELECT track_id, sim_rank, neighbour_id, co_listeners, similarity FROM neighbours
"""

RECOMMEND_COLLABORATIVE = f"""
WITH {PLAYS_CTE}, {build_neighbour_ctes("plays")}, {_CANDIDATES} SELECT * FROM collaborative
"""

RECOMMEND_HYBRID = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE}, {FEATURES_CTE}, {_TASTE_VECTORS}, {build_neighbour_ctes("plays")}, {_CANDIDATES},
scored AS (
    SELECT user_id, track_id, round(score, 9) AS by_listeners,
           round(coalesce(list_cosine_similarity(taste, v), 0), 9) AS by_sound
    FROM candidates LEFT JOIN tastes USING (user_id) LEFT JOIN vectors USING (track_id)
),
blended AS (
    SELECT user_id, track_id, ({_min_max_scale("by_listeners")} + {_min_max_scale("by_sound")}) / 2 AS score
    FROM scored
),
others AS (
    (SELECT user_id FROM user_history UNION SELECT user_id FROM user_requests)
    EXCEPT SELECT user_id FROM candidates
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, track_id) AS rec_rank,
       track_id, score, 'hybrid' AS strategy
FROM blended QUALIFY rec_rank <= 10
UNION ALL
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY playcount DESC, listeners DESC, track_id) AS rec_rank,
       track_id, NULL, 'popular'
FROM others CROSS JOIN track_stats ANTI JOIN listens USING (user_id, track_id)
WHERE user_id IS NOT NULL QUALIFY rec_rank <= 10
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {PLAYS_CTE}, {TRACKS_CTE},
training AS (SELECT * FROM plays WHERE played_at < '2025-01-01'),
{build_neighbour_ctes("training")}, {_CANDIDATES},
relevant AS (
    SELECT user_id, track_id FROM plays WHERE user_id IN (SELECT user_id FROM training)
    EXCEPT SELECT * FROM listens
),
judged AS (SELECT user_id, count(*) AS wanted FROM relevant GROUP BY ALL),
lists AS (
    SELECT 'collaborative' AS strategy, user_id, track_id
    FROM collaborative JOIN judged USING (user_id)
    UNION ALL
    SELECT 'popular', user_id, track_id
    FROM judged CROSS JOIN (SELECT track_id, count(*) AS n FROM training GROUP BY ALL)
    ANTI JOIN listens USING (user_id, track_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, track_id) <= 10
),
found AS (
    SELECT strategy, user_id, count(*) AS hits
    FROM lists JOIN relevant USING (user_id, track_id) GROUP BY ALL
),
variety AS (
    SELECT strategy, count(DISTINCT {key("genre")}) AS genre_count,
           count(DISTINCT artist_key) AS artist_count
    FROM lists JOIN tracks USING (track_id) LEFT JOIN credits USING (track_id) GROUP BY ALL
)
SELECT strategy, count(user_id) AS judged_users,
       avg(if(user_id IS NULL, NULL, coalesce(hits, 0) / 10)) AS precision_at_10,
       avg(coalesce(hits, 0) / wanted) AS recall_at_10,
       count(hits) / nullif(count(user_id), 0) AS hit_rate,
       coalesce(max(genre_count), 0) AS genres_covered,
       coalesce(max(artist_count), 0) AS artists_covered,
       genres_covered >= 6 AND artists_covered >= 1000 AS coverage_met
FROM (VALUES ('popular'), ('collaborative')) AS strategies(strategy) LEFT JOIN judged ON true
LEFT JOIN found USING (strategy, user_id) LEFT JOIN variety USING (strategy)
GROUP BY strategy
"""

"""DuckDB reference SQL for the queries in ``artists``."""

from playmart.plans.common_sql import (
    PROFILES_CTE,
    RECORDS_CTE,
    digits,
    joined,
    key,
    keys,
    trimmed,
)

_TAG_NAMES = f"[t.name FOR t IN tags.tag IF {trimmed('t.name')} IS NOT NULL]"

FLATTEN_ARTIST_PROFILES = f"""
SELECT profile_id, artist_name, nullif(mbid, '') AS mbid, {digits("stats.listeners")} AS listeners,
       {digits("stats.playcount")} AS playcount, {joined(_TAG_NAMES)} AS tags,
       [i.url FOR i IN image IF i.size = 'large' AND {trimmed("i.url")} IS NOT NULL][1]
           AS image_url,
       bio.summary AS bio_summary, bio.content AS bio_content
FROM artist_profiles
"""

FLATTEN_CATALOG_ARTISTS = """
WITH listed AS (
    SELECT record_id, generate_subscripts(genres, 1) AS genre_pos, unnest(genres) AS genre
    FROM catalog_artists
),
widest AS (
    SELECT record_id, image.url AS image_url, image.width AS image_width
    FROM (SELECT record_id, generate_subscripts(images, 1) AS place, unnest(images) AS image
          FROM catalog_artists)
    WHERE image.url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id
                               ORDER BY image.width DESC NULLS LAST, place) = 1
)
SELECT record_id, coalesce(genre_pos, 0) AS genre_pos, genre, artist_id, artist_name, popularity,
       followers.total AS followers, external_urls.web AS web_url, image_url, image_width
FROM catalog_artists LEFT JOIN listed USING (record_id) LEFT JOIN widest USING (record_id)
"""

DEDUP_LATEST = f"""
WITH identified AS (
    SELECT *, if({trimmed("mbid")} IS NOT NULL, 'id:' || mbid, 'name:' || {key("artist_name")})
              AS artist_ref
    FROM artist_profiles
)
SELECT artist_ref, profile_id, fetched_at, artist_name, stats.listeners AS listeners_text,
       count(*) OVER (PARTITION BY artist_ref) AS version_count
FROM identified WHERE artist_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_ref ORDER BY fetched_at DESC, profile_id DESC) = 1
"""

SOURCE_FALLBACK = f"""
WITH {PROFILES_CTE}, {RECORDS_CTE},
played AS (SELECT DISTINCT {key("artist_name")} AS artist_key FROM user_history),
offers AS (
    SELECT artist_key, 'primary' AS source_used, profile_id AS source_row_id, artist_name,
           {digits("stats.listeners")} AS audience, 1 AS priority, fetched_at
    FROM profiles WHERE audience IS NOT NULL
    UNION ALL
    SELECT artist_key, 'secondary', record_id, artist_name, followers.total, 2, fetched_at
    FROM records WHERE followers.total IS NOT NULL
    UNION ALL
    SELECT artist_key, 'synthetic', NULL, artist_key, NULL, 3, NULL FROM played
)
SELECT * EXCLUDE (priority, fetched_at) FROM offers JOIN played USING (artist_key)
QUALIFY row_number() OVER (PARTITION BY artist_key
                           ORDER BY priority, fetched_at DESC, source_row_id DESC) = 1
"""

_COMBINED_TAGS = f"{keys('[t.name FOR t IN p.tags.tag]')} || {keys('r.genres')}"

RECONCILE_ARTISTS = f"""
WITH {PROFILES_CTE}, {RECORDS_CTE},
ambiguous AS (
    SELECT artist_key FROM profiles WHERE {trimmed("mbid")} IS NOT NULL
    GROUP BY artist_key HAVING count(DISTINCT mbid) > 1
    UNION
    SELECT artist_key FROM records GROUP BY artist_key HAVING count(DISTINCT artist_id) > 1
)
SELECT artist_key,
       CASE WHEN r.record_id IS NULL THEN 'primary_only'
            WHEN p.profile_id IS NULL THEN 'secondary_only' ELSE 'both' END AS presence,
       if({trimmed("p.mbid")} IS NOT NULL, p.mbid, NULL) AS mbid,
       {digits("p.stats.listeners")} AS listeners, r.artist_id, r.followers.total AS followers,
       {joined(f"list_sort(list_distinct({_COMBINED_TAGS}))")} AS tags,
       artist_key IN (SELECT * FROM ambiguous) AS is_ambiguous
FROM newest_profiles p FULL JOIN newest_records r USING (artist_key)
"""

ARTIST_IDENTITY_GROUPS = f"""
WITH RECURSIVE {PROFILES_CTE}, {RECORDS_CTE},
uses AS (
    SELECT artist_key, 1 AS source, mbid AS id FROM profiles
    UNION
    SELECT artist_key, 2, artist_id FROM records
),
links AS (
    SELECT DISTINCT a.artist_key AS near, b.artist_key AS far
    FROM uses a JOIN uses b USING (source, id) WHERE {trimmed("id")} IS NOT NULL
),
reach AS (
    SELECT DISTINCT artist_key, artist_key AS other FROM uses
    UNION
    SELECT artist_key, far FROM reach JOIN links ON near = other
)
SELECT artist_key, min(other) AS group_key, count(*) AS group_size FROM reach GROUP BY artist_key
"""

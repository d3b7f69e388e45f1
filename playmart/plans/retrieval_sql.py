"""Brute-force DuckDB reference SQL for the queries in ``retrieval``."""

from playmart.plans.common_sql import PROFILES_CTE


def _term_weights(table: str, key_cols: str, text_col: str) -> str:
    return rf"""(
    SELECT {key_cols}, term,
           count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY {key_cols})) AS weight
    FROM (SELECT {key_cols},
                 lower(unnest(regexp_extract_all({text_col}, '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS term
          FROM {table})
    GROUP BY {key_cols}, term
)"""


CHUNK_BIOGRAPHIES = rf"""
WITH {PROFILES_CTE},
split AS (
    SELECT artist_key, regexp_extract_all(bio.content, '[^ \t\n\v\f\r]+') AS words
    FROM newest_profiles
),
starts AS (SELECT *, unnest(generate_series(1, len(words), 160)) AS first_word FROM split)
SELECT artist_key, first_word // 160 + 1 AS chunk_no, first_word,
       len(words[first_word:first_word + 199]) AS word_count,
       array_to_string(words[first_word:first_word + 199], ' ') AS chunk_text
FROM starts WHERE first_word = 1 OR first_word + 39 < len(words)
"""

RETRIEVE_BIO_CHUNKS = f"""
WITH chunks AS ({CHUNK_BIOGRAPHIES}),
questions AS (SELECT * FROM user_requests WHERE kind = 'question'),
scored AS (
    SELECT request_id, artist_key, chunk_no, sum(q.weight * c.weight) AS similarity
    FROM {_term_weights("questions", "request_id", "query_text")} q
    JOIN {_term_weights("chunks", "artist_key, chunk_no", "chunk_text")} c USING (term)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY round(similarity, 9) DESC, artist_key, chunk_no) AS hit_rank,
       artist_key, chunk_no, similarity, chunk_text
FROM scored JOIN chunks USING (artist_key, chunk_no) QUALIFY hit_rank <= 5
"""

# Exact nearest neighbours, which retrieve_by_embedding approximates.
EXACT_NEAREST_PASSAGES = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
passages AS (SELECT doc_id, v FROM usable JOIN documents ON doc_id = vec_id WHERE text IS NOT NULL),
nearest AS (
    SELECT vec_id AS query_id, doc_id, list_cosine_similarity(q.v, p.v) AS similarity,
           row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 12) DESC, doc_id)
               AS hit_rank
    FROM usable q JOIN passages p ON doc_id <> vec_id QUALIFY hit_rank <= 5
)
SELECT query_id, hit_rank, doc_id, similarity, text AS passage
FROM nearest JOIN documents USING (doc_id)
"""

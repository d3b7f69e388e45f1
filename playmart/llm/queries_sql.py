"""DuckDB reference SQL for selected ``queries``, run on views named after the input tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words
    FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark),
item_windows AS (
    SELECT DISTINCT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS places(place)
    WHERE width > 0),
doc_windows AS (
    SELECT doc, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
        (SELECT DISTINCT width FROM item_windows)),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + width)) AS hit
    FROM doc_windows JOIN item_windows USING (width, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""

# Bitwise CRC-32 with reflected polynomial 0xEDB88320. The initial and final states are inverted.
_WORD_CRC = """xor(4294967295, list_reduce(
    [get_bit(CAST(encode(word) AS BIT), CAST(xor(place, 7) AS INT))::BIGINT
     FOR place IN range(8 * strlen(word))],
    lambda state, digit: xor(state >> 1, (xor(state, digit) & 1) * 3988292384), 4294967295))"""

IMPORTANCE_SAMPLE = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words
    FROM documents),
features AS MATERIALIZED (
    SELECT doc, unnest(words) AS word FROM docs
    UNION ALL SELECT NULL, unnest({_WORDS}) FROM benchmark),
hashed AS MATERIALIZED (
    SELECT doc, bucket FROM features
    JOIN (SELECT word, {_WORD_CRC} % 10000 AS bucket FROM (SELECT DISTINCT word FROM features))
    USING (word)),
totals AS (SELECT bucket, count(doc) AS s, count(*) - count(doc) AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
                                   / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000)))) AS gain
    FROM totals),
scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(gained, 0)::BIGINT AS weight,
        ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT AS h,
        weight + floor(-1000 * ln(-ln((h::DOUBLE + 0.5) / 4294967296)))::BIGINT AS score
    FROM docs LEFT JOIN (
        SELECT doc, sum(gain) AS gained FROM hashed JOIN gains USING (bucket) GROUP BY doc)
    USING (doc)),
placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id, n_features) AS place,
        count(*) FILTER (n_features >= 20) OVER () * 10 // 100 AS wanted
    FROM scored)
SELECT doc_id, n_features, weight, score, if(place <= wanted, place, NULL) AS rank FROM placed
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
              unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^.,;:!?\x0A-\x0D]+')) AS piece
          FROM documents)),
phrases AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + more] FOR i IN range(1, len(words) - more + 1)]) AS words
          FROM pieces, range(3) AS lengths(more))
    GROUP BY ALL),
frequent AS MATERIALIZED (SELECT * FROM phrases WHERE f >= 10),
cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1),
parts AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM frequent WHERE len(words) = 3)
SELECT lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' '))
        AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(f)::BIGINT AS n FROM phrases WHERE len(words) = 1 GROUP BY lang)
USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM parts
    WHERE parts.lang = cuts.lang AND parts.words = cuts.words AND 100 * f >= 50 * a)
QUALIFY rank <= 2000
"""

REPEATED_STRINGS = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc, place, bytes[place:place + 199] AS string
    FROM (SELECT doc, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM docs)),
starts AS (
    SELECT doc, place, hex(string[1:1]) AS byte,
        octet_length(string) = 200 AND count(*) OVER (PARTITION BY string) > 1 AS recurs
    FROM windows),
marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc ORDER BY place ROWS 199 PRECEDING) AS removed
    FROM starts),
runs AS (
    SELECT *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS begins
    FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (begins) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc, doc_id FROM docs) LEFT JOIN runs USING (doc) GROUP BY doc, doc_id
"""

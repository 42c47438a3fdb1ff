"""DuckDB reference queries for the SQL-expressible parts of the corpus queries, over views named after the tables."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# DuckDB has no CRC-32, so this query also requires a ``folds`` view mapping each id to its held-out flag.
UNIGRAM_SCORES = f"""
WITH texts AS (
    SELECT
        row_number() OVER () AS number, doc_id, held_out,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN folds AS fold (fold_id, held_out) ON doc_id IS NOT DISTINCT FROM fold_id
), tokens AS MATERIALIZED (
    SELECT number, doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' end ')) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
"""

URL_RULE_MATCHES = """
WITH rules (ruling, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT
        row_number() OVER () AS number, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, ruling
FROM parts LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""

TEXT_COUNTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number, doc_id, {_WORDS_SQL} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), places AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT number, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS run
    FROM places WINDOW in_order AS (PARTITION BY number ORDER BY place)
), repeated AS (
    SELECT number, place FROM triples QUALIFY count(run) OVER (PARTITION BY number, run) > 1
), covered AS (
    SELECT number, count(DISTINCT place + step) AS covered FROM repeated, range(3) AS steps (step) GROUP BY number
)
SELECT
    doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (number)
"""

DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT number, label, list_transform(vector, lambda x: coalesce(x, 0)) AS vector FROM numbered
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.number, other.number AS neighbour
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.number != other.number
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), NULL) >= 0.93
), reached AS (
    SELECT number, vec_id AS id FROM numbered
    UNION
    SELECT neighbour, id FROM reached JOIN links USING (number)
)
SELECT
    vec_id, (SELECT count(*) FROM links WHERE links.number = numbered.number) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT number, min(id) AS component_id FROM reached GROUP BY number) USING (number)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM ranked
"""

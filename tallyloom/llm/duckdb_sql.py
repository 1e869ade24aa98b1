"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT number, is_item, id, first, count(*) OVER (PARTITION BY number) AS total,
        list(word) OVER (PARTITION BY number ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS first
        FROM texts)
), windows AS (
    SELECT id AS item_id, len(run) AS width, run AS phrase FROM runs WHERE is_item AND len(run) = least(total, 10)
), passages AS (
    SELECT number, width, first, run[:width] AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run) WHERE NOT is_item
), hits AS (
    SELECT number, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
    FROM passages JOIN windows USING (phrase, width)
), totals AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.number IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (number) WHERE NOT is_item
"""

# Each group of five hex digits in a digest encodes to four Base32 characters.
ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        regexp_replace(coalesce(nullif(url, ''), 'about:blank'), '[\x00-\x20\x7f]', '%20', 'g') AS target
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31)]
        FOR place IN range(32)], '') AS payload_digest,
    if(rank() OVER copies = 1, 'response', 'revisit') AS record_type,
    if(rank() OVER copies = 1, NULL, first_value(page_id) OVER copies) AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, target)
"""

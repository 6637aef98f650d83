"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

import string

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 13) AS size,
           unnest([array_to_string(words[first:first + 12], ' ')
                   FOR first IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
texts AS (
    SELECT doc_id, {_WORDS} AS words, (SELECT list(DISTINCT size) FROM windows) AS sizes
    FROM documents),
stretches AS (
    SELECT doc_id, unnest([{{first: first,
                            phrase: array_to_string(words[first:first + size - 1], ' ')}}
                           FOR first IN generate_series(1, len(words) - size + 1)],
                          recursive := true)
    FROM (SELECT doc_id, words, unnest(sizes) AS size FROM texts)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT doc_id, item, unnest(range(first, first + size)) AS place
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

WARC_ROUND_TRIP = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{string.ascii_uppercase}234567'[1 + ('0b' || bits[bit:bit + 4])::INT]
                        FOR bit IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads"""

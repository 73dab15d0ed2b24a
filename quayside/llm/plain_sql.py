"""DuckDB SQL equivalents of two queries, for cross-checking results on a sample with unique ids."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS places(place)
    WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT id, place, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows),
         unnest(range(1, len(words) - size + 2)) AS places(place)
    WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM phrases JOIN windows USING (size, phrase), unnest(range(place, place + size)) AS hit(word)
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM texts, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS places(place)
    WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS reached, two.doc_id AS further
    FROM sized AS one JOIN sized AS two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 100 * count(*) >= 85 * (one.size + two.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, further FROM reach JOIN links USING (reached))
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id)
GROUP BY ALL
"""

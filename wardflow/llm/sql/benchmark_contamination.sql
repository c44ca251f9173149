-- The words of each document that lie in ten words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start
    FROM (SELECT *, [array_to_string(words[i:i + width - 1], ' ')
                     FOR i IN range(1, len(words) - width + 2)] AS phrases
          FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT own.id, item.id::VARCHAR AS item,
           unnest(range(own.start, own.start + own.width)) AS place
    FROM runs own JOIN runs item USING (phrase) WHERE item.is_item AND NOT own.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words

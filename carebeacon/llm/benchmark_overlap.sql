-- Each document's words inside ten-word windows of benchmark items, by comparing every position.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]
    ) AS phrase
    FROM worded JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM runs doc JOIN runs item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(words)

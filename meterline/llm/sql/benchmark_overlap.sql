WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM split, widths, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT i.id::VARCHAR)) AS items
    FROM windows d JOIN windows i USING (passage), unnest(range(d.start, d.start + d.width)) AS w(word)
    WHERE i.is_item AND NOT d.is_item
    GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item

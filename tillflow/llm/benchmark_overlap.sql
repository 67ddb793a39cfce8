WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[at_word : at_word + 9], ' ')
            FOR at_word IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id AS doc_id, unnest(flatten([
        [{'start': at_word, 'passage': array_to_string(words[at_word : at_word + size - 1], ' ')}
            FOR at_word IN generate_series(1, len(words) - size + 1)]
        FOR size IN widths]), recursive := true)
    FROM (SELECT *, (SELECT list(DISTINCT width) FROM windows) AS widths FROM worded)
    WHERE kind = 'document'
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
        FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'

-- uses: document_words
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items
), runs AS (
    SELECT doc_id, start,
        list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words)
), phrases AS (
    SELECT doc_id, start, size, array_to_string(run[1:size], ' ') AS phrase FROM runs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

-- uses: document_words
WITH phrases (label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'), ('cc-by-nc', 'cc by nc')
), runs AS (
    SELECT doc_id, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words)
), places AS (
    SELECT doc_id, start, label FROM runs JOIN phrases ON starts_with(run || ' ', phrase || ' ')
)
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words

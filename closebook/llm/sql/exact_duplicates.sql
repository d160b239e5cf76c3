WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER copies = 1 AS kept,
       sha256(text) AS text_sha256
FROM bare
WINDOW copies AS (PARTITION BY text ORDER BY n_chars DESC, doc_id)

SELECT doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW same_text AS (PARTITION BY normalised)

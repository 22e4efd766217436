-- The documents that are equal without their white space, and the one of them that stays.
SELECT doc_id, first_value(doc_id) OVER (copies ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
WINDOW copies AS (PARTITION BY plain)

WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY content)

WITH files AS (
    SELECT message_id, generate_subscripts(attachments, 1)::INT AS position, unnest(attachments) AS file
    FROM (SELECT DISTINCT * FROM mail_messages) WHERE has_attachments
), decoded AS (
    SELECT message_id, position, file.name AS name, starts_with(lower(file.name), 'glnple') AS is_gln,
           regexp_matches(lower(file.name), '\.(csv|xlsx|xls)$') AS is_table,
           try(from_base64(file.content_bytes)) AS content
    FROM files
)
SELECT * EXCLUDE (content), is_gln AND position = max(position) OVER (PARTITION BY message_id, is_gln) AS last_gln,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM decoded WHERE is_gln OR is_table

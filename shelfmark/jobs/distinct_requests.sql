-- DuckDB: the distinct tidied requests, each with its key.
WITH tidied AS (
    SELECT request_id,
           regexp_replace(
               regexp_replace(COLUMNS('^(author|title|list_name|isbn|note)$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '[ \t-\r]+', ' ', 'g'
           )
    FROM requests
)
SELECT author, title, list_name, isbn, note,
       left(sha256(to_json(struct_pack(author, title, list_name, isbn, note))::VARCHAR), 32) AS request_key,
       min(request_id) AS first_request_id,
       count(*) AS n_requests
FROM tidied
GROUP BY author, title, list_name, isbn, note

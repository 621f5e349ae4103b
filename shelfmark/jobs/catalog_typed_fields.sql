-- DuckDB: the access flag and the identifier sets of each catalog row.
SELECT volume_id,
       access IS NOT DISTINCT FROM 'allow' AS access,
       list_filter(oclc_num, lambda piece, place: list_position(oclc_num, piece) = place) AS oclc_num,
       list_filter(isbn, lambda piece, place: list_position(isbn, piece) = place) AS isbn,
       list_filter(issn, lambda piece, place: list_position(issn, piece) = place) AS issn,
       list_filter(lccn, lambda piece, place: list_position(lccn, piece) = place) AS lccn
FROM (
    SELECT volume_id, access,
           string_split(oclc_num, ',') AS oclc_num, string_split(isbn, ',') AS isbn,
           string_split(issn, ',') AS issn, string_split(lccn, ',') AS lccn
    FROM catalog_volumes
)

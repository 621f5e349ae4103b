-- DuckDB: the families of records that are connected through shared identifiers.
WITH RECURSIVE pieces AS (
    SELECT bib_key, kind, trim(unnest(string_split(field, ',')), ' ') AS id_value
    FROM (UNPIVOT (SELECT bib_key, oclc_num, isbn, issn FROM catalog_volumes WHERE bib_key IS NOT NULL)
          ON oclc_num, isbn, issn INTO NAME kind VALUE field)
),
carried AS (SELECT DISTINCT * FROM pieces WHERE id_value <> ''),
neighbours AS (
    SELECT DISTINCT a.bib_key, b.bib_key AS other FROM carried a JOIN carried b USING (kind, id_value)
),
reached(bib_key, other) AS (
    SELECT bib_key, bib_key FROM catalog_volumes WHERE bib_key IS NOT NULL
    UNION
    SELECT reached.bib_key, neighbours.other FROM reached JOIN neighbours ON neighbours.bib_key = reached.other
)
SELECT bib_key, min(other) AS cluster_key, count(*) AS n_records
FROM reached
GROUP BY bib_key

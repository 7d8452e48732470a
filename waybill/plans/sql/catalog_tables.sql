-- Each owner's tables with their width and primary key.
WITH keyed AS (
    SELECT c.*, EXISTS (
        SELECT 1 FROM dict_constraints k
        WHERE k.constraint_type = 'P' AND k.owner_name = c.owner_name AND k.table_name = c.table_name
          AND list_contains(k.column_names, c.column_name)
    ) AS is_pk
    FROM dict_columns c
)
SELECT owner_name, table_name, row_number() OVER (PARTITION BY owner_name ORDER BY table_name) AS table_no,
       count(*) AS column_count,
       coalesce(list(column_name ORDER BY column_no NULLS LAST, column_name) FILTER (is_pk), []) AS pk_columns
FROM keyed GROUP BY owner_name, table_name

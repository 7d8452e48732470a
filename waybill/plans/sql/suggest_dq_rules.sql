-- The rules that each column earns by its key and type.
WITH keyed AS (
    SELECT c.*, EXISTS (
        SELECT 1 FROM dict_constraints k
        WHERE k.constraint_type = 'P' AND k.owner_name = c.owner_name AND k.table_name = c.table_name
          AND list_contains(k.column_names, c.column_name)
    ) AS is_pk
    FROM dict_columns c
), earned AS (
    SELECT *, 1 AS nth, 'null' AS rule_type, NULL AS datatype FROM keyed WHERE is_pk
    UNION ALL SELECT *, 2, 'duplicate', NULL FROM keyed WHERE is_pk
    UNION ALL SELECT *, 3, 'datatype', 'number' FROM keyed WHERE data_type ILIKE 'NUMBER%'
    UNION ALL SELECT *, 4, 'date', NULL FROM keyed WHERE data_type ILIKE '%DATE%'
)
SELECT owner_name, table_name, row_number() OVER (
           PARTITION BY owner_name, table_name ORDER BY column_no NULLS LAST, column_name, nth)::INT AS rule_no,
       column_name, rule_type, datatype
FROM earned

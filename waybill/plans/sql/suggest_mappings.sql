-- Each column's name in Pascal case.
WITH keyed AS (
    SELECT c.*, EXISTS (
        SELECT 1 FROM dict_constraints k
        WHERE k.constraint_type = 'P' AND k.owner_name = c.owner_name AND k.table_name = c.table_name
          AND list_contains(k.column_names, c.column_name)
    ) AS is_pk
    FROM dict_columns c
)
SELECT owner_name, table_name, column_name AS source_field,
       array_to_string(list_transform(regexp_split_to_array(lower(column_name), '[_\s\v\pZ\x1c-\x1f\x85]+'),
                                      lambda word: upper(word[1]) || word[2:]), '') AS target_field,
       'one_to_one' AS kind, CASE WHEN is_pk THEN 0.8 ELSE 0.6 END::DOUBLE AS confidence
FROM keyed

-- The column dictionary.
WITH keyed AS (
    SELECT c.*, EXISTS (
        SELECT 1 FROM dict_constraints k
        WHERE k.constraint_type = 'P' AND k.owner_name = c.owner_name AND k.table_name = c.table_name
          AND list_contains(k.column_names, c.column_name)
    ) AS is_pk
    FROM dict_columns c
)
SELECT owner_name, table_name, column_name, column_no, data_type,
       CASE WHEN data_type ILIKE 'NUMBER%' AND data_precision IS NOT NULL
            THEN data_precision || ',' || coalesce(data_scale, 0) ELSE data_length::VARCHAR END AS length_text,
       nullable_flag IS NOT DISTINCT FROM 'Y' AS is_nullable, is_pk, comment_text AS description,
       CASE WHEN regexp_matches(lower(column_name),
                'tax_id|taxid|vat|iban|bank_account|account_number|email|duns|external_ref|ssn|pps')
            THEN 'aead_blind_index'
            WHEN regexp_matches(lower(column_name), 'name|address|addr|phone|contact|dob|birth') THEN 'aead'
            ELSE 'none' END AS encryption
FROM keyed

-- What each column holds once protected. A cell is base64 of its UTF-8 bytes and 28 more.
WITH cells AS (
    SELECT 'erp_suppliers' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM erp_suppliers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_invoices' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM erp_invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name,
       CASE WHEN regexp_matches(lower(column_name),
                'tax_id|taxid|vat|iban|bank_account|account_number|email|duns|external_ref|ssn|pps')
            THEN 'aead_blind_index'
            WHEN regexp_matches(lower(column_name), 'name|address|addr|phone|contact|dob|birth') THEN 'aead'
            ELSE 'none' END AS encryption,
       count(cell) AS filled_cells,
       CASE WHEN encryption <> 'none' THEN coalesce(sum((strlen(cell) + 30) // 3 * 4), 0)::BIGINT END AS cipher_chars,
       CASE WHEN encryption = 'aead_blind_index' THEN count(DISTINCT lower(
           regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g'))) END AS distinct_indexes
FROM cells GROUP BY dataset, column_name

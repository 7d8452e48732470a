-- Each invoice id with its newest row on either side.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), held AS (
    SELECT * FROM target_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY target_id DESC) = 1
)
SELECT invoice_id,
       CASE WHEN target_id IS NULL THEN 'missing' WHEN row_id IS NULL THEN 'unexpected'
            ELSE 'loaded' END AS match_state,
       row_id AS last_row_id, target_id AS last_target_id,
       CASE WHEN match_state = 'loaded' THEN s.amount IS NOT DISTINCT FROM t.amount END AS amount_ok
FROM invoices s FULL JOIN held t USING (invoice_id)

-- Who holds the bank account that each invoice names.
WITH invoices AS (
    SELECT * FROM erp_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY row_id DESC) = 1
), claims AS (
    SELECT invoice_id, vendor_id,
           lower(regexp_replace(remit_iban, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS account
    FROM invoices
), holdings AS (
    SELECT DISTINCT vendor_id, true AS is_own,
           lower(regexp_replace(iban, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS account
    FROM erp_suppliers WHERE vendor_id IS NOT NULL
), accounts AS (
    SELECT account, count(*) AS owners, min(vendor_id) AS first_holder_id FROM holdings GROUP BY account
), pads AS (
    -- The inner and the outer HMAC pad of the public rehearsal index key.
    SELECT unhex(rpad('2df67d64a7f45c70ef2e25a70e8fa4e4e8a15b5e67e6bf0d32408e6dcde9f0d0', 128, '36')) AS inner_pad,
           unhex(rpad('479c170ecd9e361a85444fcd64e5ce8e82cb31340d8cd567582ae407a7839aba', 128, '5c')) AS outer_pad
)
SELECT invoice_id, vendor_id, sha256((SELECT outer_pad FROM pads) || unhex(
               sha256((SELECT inner_pad FROM pads) || encode('iban|' || account)))) AS blind_index,
       coalesce(owners, 0) AS holders, first_holder_id,
       CASE WHEN is_own THEN 'own' WHEN owners IS NULL THEN 'unknown' ELSE 'other' END AS verdict
FROM claims LEFT JOIN accounts USING (account) LEFT JOIN holdings USING (account, vendor_id) WHERE account <> ''

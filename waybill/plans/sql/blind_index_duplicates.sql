-- The blind indexes that several suppliers hold.
WITH suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), cells AS (
    SELECT vendor_id, column_name,
           lower(regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS plain
    FROM suppliers UNPIVOT (cell FOR column_name IN (tax_id, iban, email))
), pads AS (
    -- The inner and the outer HMAC pad of the public rehearsal index key.
    SELECT unhex(rpad('2df67d64a7f45c70ef2e25a70e8fa4e4e8a15b5e67e6bf0d32408e6dcde9f0d0', 128, '36')) AS inner_pad,
           unhex(rpad('479c170ecd9e361a85444fcd64e5ce8e82cb31340d8cd567582ae407a7839aba', 128, '5c')) AS outer_pad
)
SELECT column_name, sha256((SELECT outer_pad FROM pads) || unhex(
               sha256((SELECT inner_pad FROM pads) || encode(column_name || '|' || plain)))) AS blind_index,
       count(*) AS suppliers, min(vendor_id) AS first_vendor_id, max(vendor_id) AS last_vendor_id
FROM cells WHERE plain <> '' GROUP BY column_name, plain HAVING count(*) > 1

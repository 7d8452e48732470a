-- Five suppliers per country, drawn by a hash, with their sensitive fields masked.
WITH drawn AS (
    SELECT row_id, country, vendor_type, status, list_transform([vendor_name, tax_id, iban, email, address],
           lambda cell: regexp_replace(regexp_replace(regexp_replace(
               cell, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\pM]', 'x', 'g'), '\p{Lu}', 'X', 'g'), '\p{Nd}', 'n', 'g')) AS masked
    FROM erp_suppliers QUALIFY row_number() OVER (PARTITION BY country ORDER BY sha256(row_id::VARCHAR)) <= 5
)
SELECT row_id, country, vendor_type, status, masked[1] AS vendor_name, masked[2] AS tax_id, masked[3] AS iban,
       masked[4] AS email, masked[5] AS address
FROM drawn

-- Suppliers joined by chains of identifiers that at most 20 of them share.
WITH RECURSIVE suppliers AS (
    SELECT * FROM erp_suppliers WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY row_id DESC) = 1
), cells AS (
    SELECT vendor_id, column_name,
           lower(regexp_replace(cell, '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$', '', 'g')) AS plain
    FROM suppliers UNPIVOT (cell FOR column_name IN (tax_id, iban, email))
), linking AS (
    SELECT * FROM cells WHERE plain <> '' QUALIFY count(*) OVER (PARTITION BY column_name, plain) <= 20
), links AS (
    SELECT DISTINCT a.vendor_id AS one, b.vendor_id AS other FROM linking a JOIN linking b USING (column_name, plain)
), reach (vendor_id, member) AS (
    SELECT vendor_id, vendor_id FROM suppliers
    UNION
    SELECT vendor_id, other FROM reach JOIN links ON one = member
)
SELECT reach.vendor_id, min(member) AS cluster_id, count(*) AS cluster_size, arg_max(member, row_id) AS survivor_id
FROM reach JOIN suppliers ON suppliers.vendor_id = member GROUP BY reach.vendor_id

-- Each supplier's address in its pieces.
SELECT row_id, pieces[1] AS street, pieces[2] AS city, pieces[3] AS postcode,
       coalesce(len(pieces), 0)::INT AS piece_count
FROM (SELECT row_id, string_split(address, '|') AS pieces FROM erp_suppliers)

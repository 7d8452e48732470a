-- The shortest chain of foreign keys from each table to each that it reaches, breadth first.
WITH RECURSIVE known AS (
    SELECT DISTINCT owner_name, table_name FROM dict_columns
), constraints AS (
    SELECT *, [owner_name, table_name] AS node FROM dict_constraints SEMI JOIN known USING (owner_name, table_name)
), edges AS (
    SELECT DISTINCT f.node AS child, p.node AS parent
    FROM constraints f JOIN constraints p ON f.r_owner_name = p.owner_name AND f.r_constraint_name = p.constraint_name
    WHERE f.constraint_type = 'R' AND f.node <> p.node
), reach (node, needed, hops) USING KEY (node, needed) AS (
    SELECT child, parent, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.node, parent, r.hops + 1 FROM reach r JOIN edges ON child = r.needed
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach seen WHERE seen.node = r.node AND seen.needed = parent)
)
SELECT node[1] AS owner_name, node[2] AS table_name, needed[1] AS needed_owner, needed[2] AS needed_table, hops
FROM reach WHERE node <> needed

-- The longest chain of foreign keys that starts at each table.
WITH RECURSIVE known AS (
    SELECT DISTINCT owner_name, table_name FROM dict_columns
), constraints AS (
    SELECT *, [owner_name, table_name] AS node FROM dict_constraints SEMI JOIN known USING (owner_name, table_name)
), edges AS (
    SELECT DISTINCT f.node AS child, p.node AS parent
    FROM constraints f JOIN constraints p ON f.r_owner_name = p.owner_name AND f.r_constraint_name = p.constraint_name
    WHERE f.constraint_type = 'R' AND f.node <> p.node
), reach (node, ancestor) AS (
    SELECT child, parent FROM edges
    UNION
    SELECT node, parent FROM reach JOIN edges ON child = ancestor
), blocked AS (
    SELECT DISTINCT node FROM reach WHERE ancestor IN (SELECT node FROM reach WHERE node = ancestor)
), walks (node, ancestor, steps) AS (
    SELECT [owner_name, table_name], [owner_name, table_name], 0
    FROM known ANTI JOIN blocked ON node = [owner_name, table_name]
    UNION
    SELECT node, parent, steps + 1 FROM walks JOIN edges ON child = ancestor
)
SELECT owner_name, table_name, (SELECT count(*) FROM edges WHERE child = [owner_name, table_name]) AS parents,
       wave IS NULL AS is_blocked, wave
FROM known LEFT JOIN (SELECT node, max(steps) AS wave FROM walks GROUP BY node) ON node = [owner_name, table_name]

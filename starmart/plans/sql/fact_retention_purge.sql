-- Rows of the stored star removed and kept when transactions before 2018 are deleted.
WITH f AS (SELECT pid, cid, coalesce(tdate < TIMESTAMP '2018-01-01', FALSE) AS expired FROM stored_fact),
pids AS (SELECT pid FROM f GROUP BY pid HAVING bool_and(expired)),
cids AS (SELECT cid FROM f GROUP BY cid HAVING bool_and(expired))
SELECT 'Fact' AS table_name, count(*) FILTER (expired) AS rows_removed, count(*) FILTER (NOT expired) AS rows_kept FROM f
UNION ALL
SELECT 'DimCustomers', count(p.pid), count(*) - count(p.pid) FROM stored_customers c LEFT JOIN pids p ON c.pid = p.pid
UNION ALL
SELECT 'DimCards', count(p.cid), count(*) - count(p.cid) FROM card_registry c LEFT JOIN cids p ON c.cid = p.cid

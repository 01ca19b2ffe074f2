-- Card numbers used by two or more customer keys.
WITH per AS (SELECT cardno, pid, count(*) AS n FROM card_transactions
             WHERE cardno IS NOT NULL AND pid IS NOT NULL GROUP BY cardno, pid),
r AS (SELECT *, row_number() OVER (PARTITION BY cardno ORDER BY n DESC, pid) AS k FROM per)
SELECT cardno, count(*) AS customers, CAST(sum(n) AS BIGINT) AS records,
       CAST(max(pid) FILTER (WHERE k = 1) AS INT) AS main_pid
FROM r GROUP BY cardno HAVING count(*) >= 2

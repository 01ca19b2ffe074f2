-- Card numbers of the records reconciled with the card registry.
WITH used AS (SELECT cardno, count(*) AS n FROM card_transactions WHERE cardno IS NOT NULL GROUP BY cardno),
known AS (SELECT DISTINCT cardno AS r FROM card_registry WHERE cardno IS NOT NULL)
SELECT CASE WHEN cardno IS NULL THEN 'never_used' WHEN r IS NULL THEN 'missing_from_registry' ELSE 'matched' END AS status,
       count(*) AS cards, CAST(coalesce(sum(n), 0) AS BIGINT) AS records
FROM used FULL OUTER JOIN known ON cardno = r
GROUP BY 1

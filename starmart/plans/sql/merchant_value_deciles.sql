-- Merchants ranked by yearly value (ties by key) into ten groups per year.
WITH c AS (
  SELECT CAST(year(tdate) AS INT) AS year, mcc, count(*) AS n, sum(CAST(amount AS DECIMAL(18, 4))) AS v
  FROM card_transactions WHERE tdate IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT year, n, v, CAST(ntile(10) OVER (PARTITION BY year ORDER BY v DESC NULLS LAST, mcc ASC NULLS FIRST) AS INT) AS Decile FROM c)
SELECT year, Decile, count(*) AS NumMerchants, CAST(sum(n) AS BIGINT) AS TotalTransactions,
       CAST(sum(v) AS DOUBLE) AS TotalTransactionValue
FROM r GROUP BY year, Decile

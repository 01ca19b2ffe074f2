-- Per customer: count, value and spend decile.
WITH dim_customers AS (SELECT DISTINCT pid, pname, age, gender FROM card_transactions),
dim_merchants AS (SELECT DISTINCT mcc, merchant_city FROM card_transactions),
dim_trans_types AS (SELECT DISTINCT ttc, trans_type FROM card_transactions),
f AS (
  SELECT pid, ttc, mcc, tdate, CAST(amount AS DECIMAL(18, 4)) AS amt,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_brand END AS card_brand,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_type END AS card_type,
         CAST(year(tdate) AS INT) AS year, CAST(quarter(tdate) AS INT) AS quarter, CAST(month(tdate) AS INT) AS month
  FROM card_transactions
),
c AS (SELECT pid, count(*) AS n, sum(amt) AS v FROM f GROUP BY pid),
r AS (SELECT pid, n, v, CAST(ntile(10) OVER (ORDER BY v DESC NULLS LAST, pid ASC NULLS FIRST) AS INT) AS Decile FROM c)
SELECT pid, n AS NumTransactions, CAST(v AS DOUBLE) AS TotalTransactionValue, Decile FROM r

-- Each merchant city's share of the value of all cities.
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
c AS (SELECT merchant_city, sum(amt) AS v FROM f LEFT JOIN dim_merchants d ON f.mcc = d.mcc GROUP BY merchant_city)
SELECT merchant_city, CAST(round(v, 2) AS DOUBLE) AS TotalTransactionValue,
       CAST(v AS DOUBLE) / nullif((SELECT CAST(sum(v) AS DOUBLE) FROM c), 0) AS ShareOfTotalValue
FROM c

-- Refund count and value per month against gross positive value.
WITH dim_customers AS (SELECT DISTINCT pid, pname, age, gender FROM card_transactions),
dim_merchants AS (SELECT DISTINCT mcc, merchant_city FROM card_transactions),
dim_trans_types AS (SELECT DISTINCT ttc, trans_type FROM card_transactions),
f AS (
  SELECT pid, ttc, mcc, tdate, CAST(amount AS DECIMAL(18, 4)) AS amt,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_brand END AS card_brand,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_type END AS card_type,
         CAST(year(tdate) AS INT) AS year, CAST(quarter(tdate) AS INT) AS quarter, CAST(month(tdate) AS INT) AS month
  FROM card_transactions
)
SELECT year, month, count(*) FILTER (WHERE amt < 0) AS refunds,
       CAST(round(sum(amt) FILTER (WHERE amt < 0), 2) AS DOUBLE) AS refund_value,
       CAST(round(sum(amt) FILTER (WHERE amt > 0), 2) AS DOUBLE) AS gross_value
FROM f WHERE tdate IS NOT NULL GROUP BY year, month

-- Value per quarter spread over the six listed transaction codes.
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
SELECT year, quarter,
       CAST(round(sum(amt) FILTER (WHERE ttc = 1), 2) AS DOUBLE) AS chip,
       CAST(round(sum(amt) FILTER (WHERE ttc = 2), 2) AS DOUBLE) AS online,
       CAST(round(sum(amt) FILTER (WHERE ttc = 3), 2) AS DOUBLE) AS swipe,
       CAST(round(sum(amt) FILTER (WHERE ttc = 4), 2) AS DOUBLE) AS contactless,
       CAST(round(sum(amt) FILTER (WHERE ttc = 5), 2) AS DOUBLE) AS recurring,
       CAST(round(sum(amt) FILTER (WHERE ttc = 6), 2) AS DOUBLE) AS refund,
       CAST(round(sum(amt) FILTER (WHERE ttc IS NULL OR ttc NOT IN (SELECT ttc FROM trans_type_codes)), 2) AS DOUBLE) AS other
FROM f WHERE tdate IS NOT NULL GROUP BY year, quarter

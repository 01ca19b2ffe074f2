-- Per city and year: value, previous year's value and growth.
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
c AS (SELECT merchant_city, year, sum(amt) AS v FROM f LEFT JOIN dim_merchants d ON f.mcc = d.mcc
      WHERE tdate IS NOT NULL GROUP BY merchant_city, year)
SELECT a.merchant_city, a.year, CAST(round(a.v, 2) AS DOUBLE) AS value, CAST(round(b.v, 2) AS DOUBLE) AS prev_value,
       CAST(a.v AS DOUBLE) / nullif(CAST(b.v AS DOUBLE), 0) - 1 AS growth
FROM c a LEFT JOIN c b ON a.merchant_city IS NOT DISTINCT FROM b.merchant_city AND b.year = a.year - 1

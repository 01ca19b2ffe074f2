-- The ten merchants with the highest value in each year.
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
c AS (SELECT year, mcc, sum(amt) AS v FROM f WHERE tdate IS NOT NULL AND mcc IS NOT NULL AND amt IS NOT NULL GROUP BY year, mcc),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, mcc) AS INT) AS rank, mcc, v FROM c)
SELECT year, rank, mcc, CAST(round(v, 2) AS DOUBLE) AS value FROM r WHERE rank <= 10

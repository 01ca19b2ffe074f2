-- Transactions and value of each standard report against those of the records.
WITH dim_customers AS (SELECT DISTINCT pid, pname, age, gender FROM card_transactions),
dim_merchants AS (SELECT DISTINCT mcc, merchant_city FROM card_transactions),
dim_trans_types AS (SELECT DISTINCT ttc, trans_type FROM card_transactions),
f AS (
  SELECT pid, ttc, mcc, tdate, CAST(amount AS DECIMAL(18, 4)) AS amt, year(tdate) AS year, quarter(tdate) AS quarter,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_brand END AS card_brand,
         CASE WHEN cardno IS NOT NULL AND card_brand IS NOT NULL AND card_type IS NOT NULL THEN card_type END AS card_type
  FROM card_transactions
),
city AS (SELECT round(sum(amt), 2) AS v FROM f LEFT JOIN dim_merchants d ON f.mcc = d.mcc GROUP BY merchant_city),
gender AS (SELECT count(*) AS n, round(sum(amt), 2) AS v FROM f LEFT JOIN dim_customers d ON f.pid = d.pid GROUP BY year, gender),
brand AS (SELECT count(*) AS n, round(sum(amt), 2) AS v FROM f GROUP BY card_brand, card_type),
quarterly AS (
  SELECT round(sum(amt), 2) AS v FROM f LEFT JOIN dim_trans_types d ON f.ttc = d.ttc WHERE year = 2019 GROUP BY quarter, trans_type
),
report AS (
  SELECT 'TotalByCity' AS report_name, NULL AS n, CAST(sum(v) AS DECIMAL(38, 4)) AS v FROM city
  UNION ALL SELECT 'TotalByYearGender', NULL, CAST(sum(v) AS DECIMAL(38, 4)) FROM gender
  UNION ALL SELECT 'ByCardBrandType', coalesce(sum(n), 0), CAST(sum(v) AS DECIMAL(38, 4)) FROM brand
  UNION ALL SELECT 'Quarterly2019', NULL, CAST(sum(v) AS DECIMAL(38, 4)) FROM quarterly
  UNION ALL SELECT 'CubeTransactions', coalesce(sum(n), 0), NULL FROM gender
  UNION ALL SELECT 'MonthlyTrends', count(*), sum(amt) FROM f WHERE tdate IS NOT NULL
  UNION ALL SELECT 'CustomerValueDecile', count(*), sum(amt) FROM f
)
SELECT report_name, CAST(r.n AS BIGINT) AS report_records, CAST(r.v AS DOUBLE) AS report_value,
       count(f.present) AS fact_records, CAST(sum(f.amt) AS DOUBLE) AS fact_value,
       CAST(round(r.v - sum(f.amt), 2) AS DOUBLE) AS value_difference
FROM report r LEFT JOIN (SELECT *, TRUE AS present FROM f) f ON report_name <> 'Quarterly2019' OR f.year = 2019
GROUP BY report_name, r.n, r.v

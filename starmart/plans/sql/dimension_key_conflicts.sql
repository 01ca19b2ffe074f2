-- Natural dimension keys with two or more attribute rows.
WITH v AS (
  SELECT 'DimCustomers' AS dimension, CAST(pid AS BIGINT) AS key_value, count(*) AS versions
  FROM (SELECT DISTINCT pid, pname, age, gender FROM card_transactions) GROUP BY pid HAVING count(*) > 1
  UNION ALL
  SELECT 'DimTransTypes', CAST(ttc AS BIGINT), count(*)
  FROM (SELECT DISTINCT ttc, trans_type FROM card_transactions) GROUP BY ttc HAVING count(*) > 1
  UNION ALL
  SELECT 'DimMerchants', CAST(mcc AS BIGINT), count(*)
  FROM (SELECT DISTINCT mcc, merchant_city FROM card_transactions) GROUP BY mcc HAVING count(*) > 1
),
r AS (
  SELECT 'DimCustomers' AS dimension, CAST(pid AS BIGINT) AS key_value, count(*) AS records FROM card_transactions GROUP BY pid
  UNION ALL SELECT 'DimTransTypes', CAST(ttc AS BIGINT), count(*) FROM card_transactions GROUP BY ttc
  UNION ALL SELECT 'DimMerchants', CAST(mcc AS BIGINT), count(*) FROM card_transactions GROUP BY mcc
)
SELECT v.dimension, v.key_value, CAST(v.versions AS BIGINT) AS versions, CAST(r.records AS BIGINT) AS records
FROM v JOIN r ON v.dimension = r.dimension AND v.key_value IS NOT DISTINCT FROM r.key_value

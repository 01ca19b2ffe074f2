-- NULL count of each flat column.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST((SELECT count(*) FROM card_transactions) AS BIGINT) AS row_count
FROM (
  SELECT 'pid' AS column_name, count(*) FILTER (WHERE pid IS NULL) AS null_count FROM card_transactions
  UNION ALL SELECT 'pname', count(*) FILTER (WHERE pname IS NULL) FROM card_transactions
  UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL) FROM card_transactions
  UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM card_transactions
  UNION ALL SELECT 'cardno', count(*) FILTER (WHERE cardno IS NULL) FROM card_transactions
  UNION ALL SELECT 'card_brand', count(*) FILTER (WHERE card_brand IS NULL) FROM card_transactions
  UNION ALL SELECT 'card_type', count(*) FILTER (WHERE card_type IS NULL) FROM card_transactions
  UNION ALL SELECT 'tdate', count(*) FILTER (WHERE tdate IS NULL) FROM card_transactions
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM card_transactions
  UNION ALL SELECT 'ttc', count(*) FILTER (WHERE ttc IS NULL) FROM card_transactions
  UNION ALL SELECT 'trans_type', count(*) FILTER (WHERE trans_type IS NULL) FROM card_transactions
  UNION ALL SELECT 'mcc', count(*) FILTER (WHERE mcc IS NULL) FROM card_transactions
  UNION ALL SELECT 'merchant_city', count(*) FILTER (WHERE merchant_city IS NULL) FROM card_transactions
) t

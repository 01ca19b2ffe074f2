WITH dims AS (
  SELECT 'DimCustomers' AS dimension, 'pid' AS key_column, pid AS k FROM stored_customers
  UNION SELECT 'DimTransTypes', 'ttc', ttc FROM trans_type_codes
  UNION SELECT 'DimCards', 'cid', cid FROM card_registry
  UNION SELECT 'DimMerchants', 'mcc', mcc FROM stored_merchants
  UNION SELECT 'DimDate', 'date_key', date_key FROM stored_dates
), used AS (
  SELECT 'DimCustomers' AS dimension, 'pid' AS key_column, pid AS k FROM stored_fact
  UNION ALL SELECT 'DimTransTypes', 'ttc', ttc FROM stored_fact
  UNION ALL SELECT 'DimCards', 'cid', cid FROM stored_fact
  UNION ALL SELECT 'DimMerchants', 'mcc', mcc FROM stored_fact
  UNION ALL SELECT 'DimDate', 'date_key', date_key FROM stored_fact
)
SELECT u.dimension, u.key_column,
       count(*) FILTER (WHERE u.k IS NOT NULL AND d.k IS NULL) AS orphan_rows,
       count(DISTINCT u.k) FILTER (WHERE u.k IS NOT NULL AND d.k IS NULL) AS orphan_keys
FROM used u LEFT JOIN dims d ON u.dimension = d.dimension AND u.k = d.k
GROUP BY u.dimension, u.key_column

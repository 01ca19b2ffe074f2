-- Merchant dimension: distinct merchant key and city pairs.
SELECT DISTINCT mcc, merchant_city FROM card_transactions

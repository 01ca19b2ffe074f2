-- Transaction-type dimension: distinct code and label pairs.
SELECT DISTINCT ttc, trans_type FROM card_transactions

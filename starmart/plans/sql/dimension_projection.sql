-- Declared customer columns present once age is removed.
SELECT pid, pname, gender FROM card_transactions

-- Customer dimension: distinct customer attribute rows.
SELECT DISTINCT pid, pname, age, gender FROM card_transactions

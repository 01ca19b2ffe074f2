-- Whole records that occur more than once.
SELECT pid, pname, age, gender, cardno, card_brand, card_type, tdate, amount, ttc, trans_type, mcc, merchant_city,
       count(*) AS copies
FROM card_transactions
GROUP BY ALL HAVING count(*) > 1

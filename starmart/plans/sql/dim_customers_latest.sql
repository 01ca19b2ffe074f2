-- One row per customer key with the attributes of its latest record.
WITH numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST,
           ttc NULLS FIRST, mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
           card_brand NULLS FIRST, card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS BIGINT) AS tid, *
  FROM card_transactions
),
r AS (SELECT pid, pname, age, gender,
             row_number() OVER (PARTITION BY pid ORDER BY tdate DESC NULLS LAST, tid DESC) AS k FROM numbered)
SELECT pid, pname, age, gender FROM r WHERE k = 1

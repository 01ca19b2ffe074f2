-- Every record with a dense transaction id in time order.
WITH numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST,
           ttc NULLS FIRST, mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
           card_brand NULLS FIRST, card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS BIGINT) AS tid, *
  FROM card_transactions
)
SELECT * FROM numbered

-- Transaction fact: tid, keys, date key, time and amount.
WITH numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST,
           ttc NULLS FIRST, mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
           card_brand NULLS FIRST, card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS BIGINT) AS tid, *
  FROM card_transactions
),
dim_cards AS (
  SELECT CAST(row_number() OVER (ORDER BY cardno NULLS FIRST, card_brand NULLS FIRST, card_type NULLS FIRST) AS BIGINT) AS cid,
         cardno, card_brand, card_type
  FROM (SELECT DISTINCT cardno, card_brand, card_type FROM card_transactions) c
),
fact AS (
  SELECT tid, pid, cid, ttc, mcc,
         CAST(year(tdate) * 10000 + month(tdate) * 100 + day(tdate) AS INT) AS date_key, tdate, amount
  FROM numbered n LEFT JOIN dim_cards c
    ON n.cardno = c.cardno AND n.card_brand = c.card_brand AND n.card_type = c.card_type
)
SELECT * FROM fact

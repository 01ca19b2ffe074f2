-- Card lookup where NULL attributes match NULL.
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
)
SELECT tid, cid FROM numbered n JOIN dim_cards c
  ON n.cardno IS NOT DISTINCT FROM c.cardno AND n.card_brand IS NOT DISTINCT FROM c.card_brand
 AND n.card_type IS NOT DISTINCT FROM c.card_type

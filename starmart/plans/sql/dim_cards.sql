-- Card dimension: distinct card triples numbered densely in triple order.
WITH dim_cards AS (
  SELECT CAST(row_number() OVER (ORDER BY cardno NULLS FIRST, card_brand NULLS FIRST, card_type NULLS FIRST) AS BIGINT) AS cid,
         cardno, card_brand, card_type
  FROM (SELECT DISTINCT cardno, card_brand, card_type FROM card_transactions) c
)
SELECT * FROM dim_cards

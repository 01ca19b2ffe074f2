WITH t AS (
    SELECT row_number() OVER (
           ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST, ttc NULLS FIRST,
                    mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, card_brand NULLS FIRST,
                    card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS tid, *
    FROM card_transactions
), known AS (
    SELECT cardno, card_brand, card_type, tdate, tid, max(tdate) OVER (PARTITION BY cardno) AS last_time
    FROM t WHERE cardno IS NOT NULL
), once AS (
    SELECT * FROM known WHERE tdate IS NOT NULL OR last_time IS NULL
    QUALIFY row_number() OVER (PARTITION BY cardno, tdate ORDER BY tid DESC) = 1
), marked AS (
    SELECT *, lag(tid) OVER w IS NULL OR lag(card_brand) OVER w IS DISTINCT FROM card_brand
              OR lag(card_type) OVER w IS DISTINCT FROM card_type AS starts
    FROM once WINDOW w AS (PARTITION BY cardno ORDER BY tdate)
)
SELECT cardno, row_number() OVER v AS version, card_brand, card_type, tdate AS valid_from, lead(tdate) OVER v AS valid_to
FROM marked WHERE starts
WINDOW v AS (PARTITION BY cardno ORDER BY tdate)

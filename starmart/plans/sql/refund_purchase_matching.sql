WITH t AS (
    SELECT row_number() OVER (
           ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST, ttc NULLS FIRST,
                    mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, card_brand NULLS FIRST,
                    card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS tid, *
    FROM card_transactions
), pairs AS (
    SELECT r.tid AS refund_tid, p.tid, p.amount, date_diff('day', p.tdate::DATE, r.tdate::DATE) AS days,
           row_number() OVER (PARTITION BY r.tid ORDER BY p.tdate DESC, p.tid DESC) AS nth
    FROM t r JOIN t p ON p.cardno = r.cardno AND p.mcc = r.mcc AND p.tdate <= r.tdate AND p.amount >= -r.amount
    WHERE r.amount < 0
)
SELECT r.tid AS refund_tid, r.amount AS refund_amount, p.tid AS purchase_tid, p.amount AS purchase_amount, p.days AS days_between
FROM t r LEFT JOIN pairs p ON p.refund_tid = r.tid AND p.nth = 1
WHERE r.amount < 0

WITH t AS (
    SELECT row_number() OVER (
           ORDER BY tdate NULLS FIRST, pid NULLS FIRST, cardno NULLS FIRST, amount NULLS FIRST, ttc NULLS FIRST,
                    mcc NULLS FIRST, pname NULLS FIRST, age NULLS FIRST, gender NULLS FIRST, card_brand NULLS FIRST,
                    card_type NULLS FIRST, trans_type NULLS FIRST, merchant_city NULLS FIRST) AS tid, *
    FROM card_transactions
), dated AS (
    SELECT * FROM t WHERE tdate IS NOT NULL
), customers AS (
    SELECT * FROM dated WHERE pid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pid, tdate ORDER BY tid DESC) = 1
), types AS (
    SELECT * FROM dated WHERE ttc IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ttc, tdate ORDER BY tid DESC) = 1
), merchants AS (
    SELECT * FROM dated WHERE mcc IS NOT NULL QUALIFY row_number() OVER (PARTITION BY mcc, tdate ORDER BY tid DESC) = 1
), cards AS (
    SELECT * FROM dated WHERE cardno IS NOT NULL QUALIFY row_number() OVER (PARTITION BY cardno, tdate ORDER BY tid DESC) = 1
), f AS (
    SELECT s.*, r.cardno FROM stored_fact s LEFT JOIN card_registry r ON r.cid = s.cid
)
SELECT f.tid, f.pid, cu.pname, cu.age, cu.gender, f.cid, f.cardno, ca.card_brand, ca.card_type, f.tdate, f.amount,
       f.ttc, ty.trans_type, f.mcc, me.merchant_city
FROM f
ASOF LEFT JOIN customers cu ON cu.pid = f.pid AND cu.tdate <= f.tdate
ASOF LEFT JOIN types ty ON ty.ttc = f.ttc AND ty.tdate <= f.tdate
ASOF LEFT JOIN merchants me ON me.mcc = f.mcc AND me.tdate <= f.tdate
ASOF LEFT JOIN cards ca ON ca.cardno = f.cardno AND ca.tdate <= f.tdate

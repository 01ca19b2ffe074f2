-- Code and label pairs of the records that are not in the code list.
WITH p AS (SELECT ttc, trans_type, count(*) AS records FROM card_transactions GROUP BY ttc, trans_type)
SELECT p.ttc, p.trans_type,
       CASE WHEN c.ttc IS NULL THEN 'unknown_code' ELSE 'label_mismatch' END AS issue, p.records
FROM p LEFT JOIN trans_type_codes c ON p.ttc = c.ttc
WHERE c.ttc IS NULL OR p.trans_type IS NULL OR p.trans_type <> c.trans_type

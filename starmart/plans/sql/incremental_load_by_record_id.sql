WITH latest AS (
    SELECT DISTINCT * FROM record_deliveries
    QUALIFY rank() OVER (PARTITION BY record_id ORDER BY delivery_no DESC) = 1
), known AS (
    SELECT cardno, min(cid) AS cid FROM card_registry WHERE cardno IS NOT NULL GROUP BY cardno
), cards AS (
    SELECT * FROM known
    UNION ALL
    SELECT cardno, greatest(coalesce((SELECT max(cid) FROM card_registry), 0), coalesce((SELECT max(cid) FROM stored_fact), 0))
                   + row_number() OVER (ORDER BY encode(cardno))
    FROM (SELECT DISTINCT cardno FROM latest WHERE cardno IS NOT NULL AND cardno NOT IN (SELECT cardno FROM known))
), delivered AS (
    SELECT l.record_id, l.pid, c.cid, l.ttc, l.mcc, year(l.tdate) * 10000 + month(l.tdate) * 100 + day(l.tdate) AS date_key, l.tdate, l.amount
    FROM latest l LEFT JOIN cards c ON c.cardno = l.cardno
)
SELECT f.* FROM stored_fact f WHERE f.record_id IS NULL OR f.record_id NOT IN (SELECT record_id FROM delivered)
UNION ALL
SELECT f.tid, d.* FROM stored_fact f JOIN delivered d ON d.record_id = f.record_id
UNION ALL
SELECT coalesce((SELECT max(tid) FROM stored_fact), 0) + row_number() OVER (ORDER BY d.record_id), d.*
FROM delivered d WHERE d.record_id NOT IN (SELECT record_id FROM stored_fact WHERE record_id IS NOT NULL)

-- Header status and distinct data line count of each delivered file copy.
WITH l AS (SELECT file_name, received_at, line_no, regexp_replace(line, '\r$', '') AS clean FROM transaction_feed)
SELECT file_name, received_at,
       coalesce(max(CASE WHEN line_no = 1 THEN
         CASE WHEN clean = 'pid|pname|age|gender|cardno|card_brand|card_type|tdate|amount|ttc|trans_type|mcc|merchant_city' THEN 'ok'
              WHEN lower(clean) = 'pid|pname|age|gender|cardno|card_brand|card_type|tdate|amount|ttc|trans_type|mcc|merchant_city' THEN 'case'
              ELSE 'other' END END), 'other') AS header_status,
       count(DISTINCT CASE WHEN line_no > 1 AND clean <> '' THEN line_no END) AS data_lines
FROM l GROUP BY file_name, received_at

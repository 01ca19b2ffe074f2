WITH active AS (
    SELECT DISTINCT pid, CAST(date_trunc('month', tdate) AS DATE) AS month
    FROM card_transactions
    WHERE pid IS NOT NULL AND tdate IS NOT NULL
),
first_month AS (SELECT pid, min(month) AS cohort_month FROM active GROUP BY pid),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first_month GROUP BY cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_customers,
       count(*) AS active_customers,
       count(*) / cohort_customers AS retention
FROM active JOIN first_month USING (pid) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers

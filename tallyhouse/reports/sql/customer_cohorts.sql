WITH invoices AS (
    SELECT customerid, transdate,
           CAST(date_trunc('month', min(transdate) OVER (PARTITION BY customerid)) AS DATE) AS cohort_month
    FROM raw_invoice
    WHERE customerid IS NOT NULL AND transdate BETWEEN '2010-01-01' AND '2026-02-28'
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM invoices GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, transdate) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customerid) AS active_customers, count(*) AS invoice_count,
       count(DISTINCT customerid) / cohort_size AS retention
FROM invoices
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

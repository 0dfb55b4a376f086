WITH monthly AS (
    SELECT b.id AS branch_nk, CAST(date_trunc('month', h.transdate) AS DATE) AS month_start,
           sum(coalesce(d.salesamount, 0)) AS sales_amount
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    LEFT JOIN raw_branch b ON b.id = h.branchid
    WHERE h.transdate BETWEEN '2010-01-01' AND '2110-12-30'
    GROUP BY ALL
)
SELECT m.*, last_month.sales_amount AS previous_month, last_year.sales_amount AS previous_year,
       sum(m.sales_amount) OVER (PARTITION BY m.branch_nk, year(m.month_start) ORDER BY m.month_start) AS year_to_date
FROM monthly m
LEFT JOIN monthly last_month
    ON last_month.branch_nk IS NOT DISTINCT FROM m.branch_nk AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly last_year
    ON last_year.branch_nk IS NOT DISTINCT FROM m.branch_nk AND last_year.month_start = m.month_start - INTERVAL 1 YEAR

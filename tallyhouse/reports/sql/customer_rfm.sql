WITH habits AS (
    SELECT customerid, CAST(DATE '2026-02-28' - max(transdate) AS INTEGER) AS recency_days,
           count(*) AS frequency, sum(coalesce(totalamount, 0)) AS monetary
    FROM raw_invoice
    WHERE customerid IS NOT NULL AND transdate <= DATE '2026-02-28'
    GROUP BY customerid
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM habits

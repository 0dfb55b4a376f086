SELECT invoiceid, CAST(DATE '2026-03-01' - transdate AS INTEGER) AS age_days,
       CASE WHEN age_days > 0 THEN age_days ELSE 0 END AS clamped_age_days
FROM raw_invoice

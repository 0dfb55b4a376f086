SELECT customerid, currencycode, count(*) AS open_invoices, sum(outstanding) AS total_open,
       coalesce(sum(outstanding) FILTER (days <= 0), 0) AS not_due,
       coalesce(sum(outstanding) FILTER (days > 0 AND days <= 30), 0) AS days_1_30,
       coalesce(sum(outstanding) FILTER (days > 30 AND days <= 60), 0) AS days_31_60,
       coalesce(sum(outstanding) FILTER (days > 60 AND days <= 90), 0) AS days_61_90,
       coalesce(sum(outstanding) FILTER (days > 90), 0) AS days_over_90,
       coalesce(sum(outstanding) FILTER (duedate IS NULL), 0) AS no_due_date
FROM (SELECT *, DATE '2026-02-28' - duedate AS days FROM raw_invoice WHERE outstanding > 0)
GROUP BY customerid, currencycode

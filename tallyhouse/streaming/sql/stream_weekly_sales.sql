SELECT transdate - CAST(dayofweek(transdate) AS INTEGER) AS week_start, branchid, currencycode,
       count(*) AS invoice_count,
       sum(coalesce(totalamount, 0)) AS total_amount, sum(coalesce(outstanding, 0)) AS outstanding
FROM raw_invoice
WHERE transdate IS NOT NULL
GROUP BY ALL

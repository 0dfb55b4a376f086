SELECT customerid, currencycode, transdate, invoiceid,
       coalesce(totalamount, 0) AS billed, coalesce(outstanding, 0) AS outstanding,
       sum(coalesce(totalamount, 0)) OVER so_far AS billed_to_date,
       sum(coalesce(outstanding, 0)) OVER so_far AS balance
FROM raw_invoice
WHERE customerid IS NOT NULL
WINDOW so_far AS (PARTITION BY customerid, currencycode ORDER BY transdate NULLS LAST, invoiceid)

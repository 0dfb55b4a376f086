WITH sums AS (
    SELECT invoiceid, sum(grossamount) AS line_gross, sum(salesamount) AS line_sales
    FROM raw_invoice_detail
    GROUP BY invoiceid
)
SELECT coalesce(h.invoiceid, s.invoiceid) AS invoiceid,
       CASE WHEN h.invoiceid IS NULL THEN 'no_header'
            WHEN s.invoiceid IS NULL THEN 'no_lines'
            WHEN (subtotal IS NULL) <> (line_gross IS NULL) OR abs(subtotal - line_gross) > 0.01 THEN 'subtotal'
            WHEN (totalamount IS NULL) <> (line_sales IS NULL) OR abs(totalamount - line_sales) > 0.01 THEN 'total'
       END AS problem,
       subtotal, totalamount, line_gross, line_sales
FROM raw_invoice h
FULL JOIN sums s ON s.invoiceid = h.invoiceid
WHERE problem IS NOT NULL

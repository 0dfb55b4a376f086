WITH invoices AS (
    SELECT invoiceid, h.customerid, h.transdate, count(*) AS line_count,
           list((d.itemid, d.quantity, d.unitprice) ORDER BY d.itemid, d.quantity, d.unitprice) AS content
    FROM raw_invoice h
    JOIN raw_invoice_detail d USING (invoiceid)
    WHERE h.customerid IS NOT NULL AND h.transdate IS NOT NULL
    GROUP BY ALL
)
SELECT invoiceid, lag(invoiceid) OVER alike AS earlier_invoiceid, customerid,
       CAST(transdate - lag(transdate) OVER alike AS INTEGER) AS days_apart, line_count
FROM invoices
WINDOW alike AS (PARTITION BY customerid, content ORDER BY transdate, invoiceid)
QUALIFY days_apart <= 7

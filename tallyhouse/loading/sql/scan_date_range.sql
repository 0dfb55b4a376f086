SELECT h.invoiceid, h.transdate, h.customerid, h.totalamount,
       count(d.detailid) AS line_count, sum(d.salesamount) AS sales_amount
FROM raw_invoice h
LEFT JOIN raw_invoice_detail d USING (invoiceid)
WHERE h.transdate BETWEEN DATE '2025-11-24' AND DATE '2026-01-06'
GROUP BY ALL

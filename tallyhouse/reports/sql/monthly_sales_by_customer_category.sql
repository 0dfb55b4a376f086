SELECT CAST(year(h.day) AS INTEGER) AS year, CAST(month(h.day) AS INTEGER) AS month, c.categoryname AS category_name,
       count(*) AS line_count, sum(d.quantity) AS quantity,
       sum(d.grossamount) AS gross_amount, sum(d.salesamount) AS sales_amount
FROM raw_invoice_detail d
JOIN (
    SELECT *, CASE WHEN transdate BETWEEN '2010-01-01' AND '2110-12-30' THEN transdate END AS day FROM raw_invoice
) h USING (invoiceid)
LEFT JOIN raw_customer c ON c.id = h.customerid
GROUP BY ALL

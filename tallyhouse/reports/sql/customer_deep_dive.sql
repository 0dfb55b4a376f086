WITH billed AS (
    SELECT c.id, c.name, c.categoryname, count(h.invoiceid) AS invoice_count,
           min(h.transdate) AS first_date, max(h.transdate) AS last_date, sum(coalesce(h.outstanding, 0)) AS outstanding
    FROM raw_customer c
    LEFT JOIN raw_invoice h ON h.customerid = c.id
    GROUP BY ALL
)
SELECT b.id AS customer_nk, b.name AS customer_name, b.categoryname AS category_name,
       b.invoice_count, b.first_date, b.last_date,
       count(d.detailid) AS line_count, count(DISTINCT d.itemid) AS item_count,
       sum(coalesce(d.grossamount, 0)) AS gross_amount, sum(coalesce(d.salesamount, 0)) AS sales_amount,
       b.outstanding
FROM billed b
LEFT JOIN raw_invoice h ON h.customerid = b.id
LEFT JOIN raw_invoice_detail d ON d.invoiceid = h.invoiceid
GROUP BY ALL

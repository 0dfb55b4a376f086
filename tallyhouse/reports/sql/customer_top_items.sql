WITH bought AS (
    SELECT c.id AS customer_nk, i.id AS item_nk, i.name AS item_name,
           count(*) AS line_count, sum(coalesce(d.salesamount, 0)) AS sales_amount
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    JOIN raw_customer c ON c.id = h.customerid
    JOIN raw_item i ON i.id = d.itemid
    GROUP BY ALL
)
SELECT customer_nk,
       CAST(row_number() OVER (PARTITION BY customer_nk ORDER BY sales_amount DESC, item_nk) AS INTEGER) AS item_rank,
       item_nk, item_name, line_count, sales_amount
FROM bought
QUALIFY item_rank <= 5

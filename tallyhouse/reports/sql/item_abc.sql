WITH sales AS (
    SELECT itemid AS item_nk, sum(salesamount) AS sales_amount
    FROM raw_invoice_detail
    WHERE invoiceid IN (SELECT invoiceid FROM raw_invoice) AND itemid IN (SELECT id FROM raw_item)
    GROUP BY itemid
    HAVING sales_amount > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first AS running,
           sum(sales_amount) OVER () AS total
    FROM sales
    WINDOW best_first AS (ORDER BY sales_amount DESC, item_nk)
)
SELECT item_nk, sales_amount, sales_rank, CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN running - sales_amount < 0.80 * total THEN 'A'
            WHEN running - sales_amount < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked

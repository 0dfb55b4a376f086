WITH valued AS (
    SELECT d.itemid,
           round(d.salesamount * h.rate, 6) AS line_revenue,
           round(d.quantity * d.unitratio, 6) AS line_quantity,
           round(line_quantity * i.vendorprice, 6) AS line_cost,
           line_revenue + line_cost IS NOT NULL AS costed
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    JOIN raw_item i ON i.id = d.itemid
)
SELECT itemid AS item_nk, count(*) AS line_count, count(*) FILTER (costed) AS costed_lines,
       sum(line_quantity) FILTER (costed) AS base_quantity,
       sum(line_revenue) FILTER (costed) AS revenue,
       sum(line_cost) FILTER (costed) AS cost,
       sum(line_revenue - line_cost) AS margin
FROM valued
GROUP BY itemid

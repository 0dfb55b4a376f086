WITH RECURSIVE counts_under(own_name, category_name) AS (
    SELECT itemcategoryname, itemcategoryname FROM raw_item
    UNION
    SELECT u.own_name, c.parentname
    FROM counts_under u
    JOIN raw_item_category c ON c.name = u.category_name
    WHERE c.parentname IS NOT NULL
)
SELECT category_name,
       count(*) FILTER (own_name = category_name) AS own_lines, count(*) AS total_lines,
       coalesce(sum(d.salesamount) FILTER (own_name = category_name), 0) AS own_sales,
       coalesce(sum(d.salesamount), 0) AS total_sales
FROM raw_invoice_detail d
JOIN raw_invoice USING (invoiceid)
JOIN raw_item i ON i.id = d.itemid
JOIN counts_under ON own_name = i.itemcategoryname
GROUP BY category_name

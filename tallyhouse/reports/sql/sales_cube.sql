WITH sales AS (
    SELECT CAST(CASE WHEN h.transdate BETWEEN '2010-01-01' AND '2110-12-30' THEN year(h.transdate) END AS INTEGER) AS year,
           b.name AS branch_name, c.billprovince AS province, i.itemcategoryname AS item_category,
           invoiceid, d.salesamount
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    LEFT JOIN raw_branch b ON b.id = h.branchid
    LEFT JOIN raw_customer c ON c.id = h.customerid
    LEFT JOIN raw_item i ON i.id = d.itemid
)
SELECT CAST(grouping(year, branch_name, province, item_category) AS INTEGER) AS rolled_up,
       year, branch_name, province, item_category,
       count(*) AS line_count, count(DISTINCT invoiceid) AS invoice_count, sum(salesamount) AS sales_amount
FROM sales
GROUP BY CUBE (year, branch_name, province, item_category)
HAVING count(*) > 0

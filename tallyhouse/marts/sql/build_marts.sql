SELECT d.detailid AS detail_nk,
       CASE WHEN h.transdate BETWEEN '2010-01-01' AND '2110-12-30' THEN h.transdate END AS invoice_date,
       CASE WHEN h.duedate BETWEEN '2010-01-01' AND '2110-12-30' THEN h.duedate END AS due_date,
       CASE WHEN h.shipdate BETWEEN '2010-01-01' AND '2110-12-30' THEN h.shipdate END AS ship_date,
       c.name AS customer_name, b.name AS branch_name, i.name AS item_name,
       CASE WHEN i.useppn THEN 'PPN Applied' WHEN i.id IS NOT NULL THEN 'No PPN' END AS ppn_status,
       w.name AS warehouse_name,
       CASE WHEN w.suspended THEN 'Suspended' WHEN w.id IS NOT NULL THEN 'Active' END AS warehouse_status,
       d.quantity, d.salesamount AS sales_amount
FROM raw_invoice_detail d
JOIN raw_invoice h USING (invoiceid)
LEFT JOIN raw_customer c ON c.id = h.customerid
LEFT JOIN raw_branch b ON b.id = h.branchid
LEFT JOIN raw_item i ON i.id = d.itemid
LEFT JOIN raw_warehouse w ON w.id = d.warehouseid

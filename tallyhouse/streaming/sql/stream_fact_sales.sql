SELECT d.detailid AS detail_nk,
       CASE WHEN h.transdate BETWEEN '2010-01-01' AND '2110-12-30'
            THEN md5(strftime(h.transdate, '%Y-%m-%d')) END AS inv_date_id,
       md5(CAST(i.id AS VARCHAR)) AS item_id, md5(CAST(c.id AS VARCHAR)) AS customer_id,
       md5(CAST(b.id AS VARCHAR)) AS branch_id, md5(CAST(w.id AS VARCHAR)) AS warehouse_id,
       d.quantity, d.salesamount AS sales_amount
FROM raw_invoice_detail d
JOIN raw_invoice h USING (invoiceid)
LEFT JOIN raw_item i ON i.id = d.itemid
LEFT JOIN raw_customer c ON c.id = h.customerid
LEFT JOIN raw_branch b ON b.id = h.branchid
LEFT JOIN raw_warehouse w ON w.id = d.warehouseid

SELECT source_column, missing_value, count(*) AS row_count
FROM (
    SELECT 'raw_invoice_detail.invoiceid' AS source_column, CAST(invoiceid AS VARCHAR) AS missing_value
    FROM raw_invoice_detail WHERE invoiceid NOT IN (SELECT invoiceid FROM raw_invoice)
    UNION ALL
    SELECT 'raw_invoice_detail.itemid', CAST(itemid AS VARCHAR)
    FROM raw_invoice_detail WHERE itemid NOT IN (SELECT id FROM raw_item)
    UNION ALL
    SELECT 'raw_invoice_detail.warehouseid', CAST(warehouseid AS VARCHAR)
    FROM raw_invoice_detail WHERE warehouseid NOT IN (SELECT id FROM raw_warehouse)
    UNION ALL
    SELECT 'raw_invoice.customerid', CAST(customerid AS VARCHAR)
    FROM raw_invoice WHERE customerid NOT IN (SELECT id FROM raw_customer)
    UNION ALL
    SELECT 'raw_invoice.branchid', CAST(branchid AS VARCHAR)
    FROM raw_invoice WHERE branchid NOT IN (SELECT id FROM raw_branch)
    UNION ALL
    SELECT 'raw_customer.branchid', CAST(branchid AS VARCHAR)
    FROM raw_customer WHERE branchid NOT IN (SELECT id FROM raw_branch)
    UNION ALL
    SELECT 'raw_customer.categoryname', categoryname
    FROM raw_customer WHERE categoryname NOT IN (SELECT name FROM raw_customer_category)
    UNION ALL
    SELECT 'raw_item.itemcategoryname', itemcategoryname
    FROM raw_item WHERE itemcategoryname NOT IN (SELECT name FROM raw_item_category)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL

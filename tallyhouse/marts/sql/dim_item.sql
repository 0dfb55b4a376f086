SELECT md5(CAST(id AS VARCHAR)) AS id, raw_item.id AS item_nk, no AS item_number, name AS item_name,
       itemtype AS item_type, itemcategoryname AS item_category_name, unit1name AS unit_name,
       unitprice AS unit_price, vendorprice AS vendor_price,
       CASE WHEN useppn THEN 'PPN Applied' ELSE 'No PPN' END AS ppn_status,
       salesglaccountno AS sales_gl_account_no, cogsglaccountno AS cogs_gl_account_no,
       extractedat AS effective_date, CAST(NULL AS DATE) AS end_date, true AS is_current
FROM raw_item

SELECT 'raw_invoice' AS table_name, count(*) AS row_count,
       min(extractedat) AS first_extracted, max(extractedat) AS last_extracted
FROM raw_invoice
UNION ALL SELECT 'raw_invoice_detail', count(*), min(extractedat), max(extractedat) FROM raw_invoice_detail
UNION ALL SELECT 'raw_customer', count(*), min(extractedat), max(extractedat) FROM raw_customer
UNION ALL SELECT 'raw_item', count(*), min(extractedat), max(extractedat) FROM raw_item
UNION ALL SELECT 'raw_branch', count(*), min(extractedat), max(extractedat) FROM raw_branch
UNION ALL SELECT 'raw_warehouse', count(*), min(extractedat), max(extractedat) FROM raw_warehouse
UNION ALL SELECT 'raw_customer_category', count(*), min(extractedat), max(extractedat) FROM raw_customer_category
UNION ALL SELECT 'raw_item_category', count(*), min(extractedat), max(extractedat) FROM raw_item_category

SELECT 'item' AS entity, id, printf('ITM-%04d', id) AS code FROM raw_item
UNION ALL
SELECT 'customer', id, printf('CUST-%05d', id) FROM raw_customer
UNION ALL
SELECT 'invoice', invoiceid, printf('INV-2026-%05d', invoiceid) FROM raw_invoice

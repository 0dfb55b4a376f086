WITH sold AS (
    SELECT l.*, h.customerid, h.branchid FROM raw_invoice_detail l JOIN raw_invoice h USING (invoiceid)
), mentions (dimension, member_nk, name, extractedat, row_key) AS (
    SELECT 'customer', customerid, customername, extractedat, invoiceid FROM raw_invoice
    UNION ALL SELECT 'branch', branchid, branchname, extractedat, invoiceid FROM raw_invoice
    UNION ALL SELECT 'item', itemid, itemname, extractedat, detailid FROM sold
    UNION ALL SELECT 'warehouse', warehouseid, warehousename, extractedat, detailid FROM sold
), referred AS (
    SELECT dimension, member_nk, first(name ORDER BY name IS NULL, extractedat DESC, row_key DESC) AS name
    FROM mentions WHERE member_nk IS NOT NULL GROUP BY ALL
), masters (dimension, member_nk, name) AS (
    SELECT 'customer', id, name FROM raw_customer
    UNION ALL SELECT 'branch', id, name FROM raw_branch
    UNION ALL SELECT 'item', id, name FROM raw_item
    UNION ALL SELECT 'warehouse', id, name FROM raw_warehouse
), members AS (
    SELECT dimension, member_nk, m.member_nk IS NULL AS is_inferred, if(is_inferred, r.name, m.name) AS member_name
    FROM masters m FULL JOIN referred r USING (dimension, member_nk)
), sales (dimension, member_nk, lines, amount) AS (
    SELECT 'customer', customerid, count(*), sum(salesamount) FROM sold GROUP BY customerid
    UNION ALL SELECT 'branch', branchid, count(*), sum(salesamount) FROM sold GROUP BY branchid
    UNION ALL SELECT 'item', itemid, count(*), sum(salesamount) FROM sold GROUP BY itemid
    UNION ALL SELECT 'warehouse', warehouseid, count(*), sum(salesamount) FROM sold GROUP BY warehouseid
)
SELECT dimension, member_nk, md5(member_nk::VARCHAR) AS id, member_name, is_inferred,
       coalesce(lines, 0) AS line_count, coalesce(amount, 0)::DECIMAL(38, 6) AS sales_amount
FROM members LEFT JOIN sales USING (dimension, member_nk)

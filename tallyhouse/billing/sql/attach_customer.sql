SELECT h.invoiceid, h.customerid, c.name AS customer_name, c.branchid AS branch_id, c.branchname AS branch_name,
       c.name IS DISTINCT FROM h.customername
           OR c.branchid IS DISTINCT FROM h.branchid
           OR c.branchname IS DISTINCT FROM h.branchname AS changed
FROM raw_invoice h
JOIN raw_customer c ON c.id = h.customerid

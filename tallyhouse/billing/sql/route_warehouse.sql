WITH routed AS (
    SELECT d.detailid, h.branchid, d.warehouseid,
           CAST(CASE WHEN h.branchid = 1 AND d.seq % 2 = 0 THEN 1
                     WHEN h.branchid IN (1, 2, 3, 4) THEN h.branchid + 1
                     ELSE 6 END AS BIGINT) AS routed_warehouse_id
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
)
SELECT detailid, branchid, routed_warehouse_id, w.name AS routed_warehouse_name,
       warehouseid IS DISTINCT FROM routed_warehouse_id AS rerouted
FROM routed
LEFT JOIN raw_warehouse w ON w.id = routed_warehouse_id

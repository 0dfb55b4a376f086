WITH drawn AS (
    SELECT invoiceid, branchid, totalamount, count(*) OVER (PARTITION BY branchid) AS stratum_size
    FROM raw_invoice
    QUALIFY row_number() OVER (PARTITION BY branchid ORDER BY md5(CAST(invoiceid AS VARCHAR)), invoiceid) <= 50
)
SELECT *, stratum_size / count(*) OVER (PARTITION BY branchid) AS weight
FROM drawn

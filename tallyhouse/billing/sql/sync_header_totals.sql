WITH sums AS (
    SELECT invoiceid,
           CAST(sum(grossamount) AS DECIMAL(22, 6)) AS gross,
           CAST(sum(salesamount) AS DECIMAL(22, 6)) AS net
    FROM raw_invoice_detail
    GROUP BY invoiceid
)
SELECT invoiceid, subtotal, totalamount, outstanding, false AS synced
FROM raw_invoice ANTI JOIN sums USING (invoiceid)
UNION ALL
SELECT invoiceid, gross, net,
       CAST(CASE status WHEN 'PAID' THEN 0 WHEN 'PARTIAL' THEN round(net * 0.35, 6) ELSE net END AS DECIMAL(22, 6)),
       true
FROM raw_invoice JOIN sums USING (invoiceid)

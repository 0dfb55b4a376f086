WITH totals AS (
    SELECT h.invoiceid, h.status, count(*) AS priced_lines,
           sum(round(d.quantity * i.unitprice, 6)) AS gross,
           sum(round(d.quantity * i.unitprice
                     * CASE WHEN d.seq % 5 = 0 THEN 0.90 WHEN d.seq % 3 = 0 THEN 0.95 ELSE 1.00 END, 6)) AS net
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    JOIN raw_item i ON i.id = d.itemid
    GROUP BY ALL
)
SELECT invoiceid, priced_lines, CAST(gross AS DECIMAL(22, 6)) AS sub_total, CAST(net AS DECIMAL(22, 6)) AS total_amount,
       CAST(CASE status WHEN 'PAID' THEN 0 WHEN 'PARTIAL' THEN round(net * 0.35, 6)
                        ELSE net END AS DECIMAL(22, 6)) AS outstanding
FROM totals

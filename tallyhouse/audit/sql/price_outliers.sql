SELECT d.detailid, d.itemid, d.unitprice,
       quantile_disc(d.unitprice, 0.5) OVER comparable AS median_price,
       count(*) OVER comparable AS group_lines
FROM raw_invoice_detail d
JOIN raw_invoice h USING (invoiceid)
WHERE d.itemid IS NOT NULL AND d.unitprice > 0
WINDOW comparable AS (PARTITION BY d.itemid, d.unitid, h.currencycode)
QUALIFY group_lines >= 5 AND (d.unitprice > 3 * median_price OR 3 * d.unitprice < median_price)

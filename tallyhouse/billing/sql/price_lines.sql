SELECT detailid,
       CASE WHEN seq % 5 = 0 THEN 10 WHEN seq % 3 = 0 THEN 5 ELSE 0 END AS discount_percent,
       CAST(round(quantity * unitprice, 6) AS DECIMAL(22, 6)) AS gross_amount,
       CAST(round(quantity * unitprice * (100 - discount_percent) * 0.01, 6) AS DECIMAL(22, 6)) AS sales_amount
FROM raw_invoice_detail

SELECT invoiceid, status,
       CAST(CASE status WHEN 'PAID' THEN 0 WHEN 'PARTIAL' THEN round(totalamount * 0.35, 6)
                        ELSE totalamount END AS DECIMAL(22, 6)) AS balance
FROM raw_invoice

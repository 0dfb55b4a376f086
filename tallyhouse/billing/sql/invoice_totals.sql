SELECT invoiceid, count(*) AS line_count,
       CAST(sum(grossamount) AS DECIMAL(22, 6)) AS sub_total,
       CAST(sum(salesamount) AS DECIMAL(22, 6)) AS total_amount
FROM raw_invoice_detail
GROUP BY invoiceid

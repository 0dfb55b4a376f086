SELECT CAST(date_trunc('month', h.transdate) AS DATE) AS month_start, h.currencycode, count(*) AS line_count,
       count(*) FILTER (h.rate IS NULL OR h.rate <= 0) AS unconverted_lines,
       sum(d.salesamount) AS sales_amount,
       sum(round(d.salesamount * h.rate, 6)) FILTER (h.rate > 0) AS home_sales,
       sum(round((d.grossamount - d.salesamount) * h.rate, 6)) FILTER (h.rate > 0) AS home_discount
FROM raw_invoice_detail d
JOIN raw_invoice h USING (invoiceid)
GROUP BY ALL

SELECT count(*) AS invoice_count, (SELECT count(*) FROM raw_invoice_detail) AS line_count,
       min(size) AS min_lines, max(size) AS max_lines
FROM (SELECT count(*) AS size FROM raw_invoice_detail GROUP BY invoiceid)

SELECT detailid, invoiceid, seq, row_number() OVER (ORDER BY invoiceid, seq NULLS LAST, detailid) AS line_number
FROM raw_invoice_detail

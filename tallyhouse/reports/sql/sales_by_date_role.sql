SELECT date_role,
       CAST(CASE WHEN day BETWEEN '2010-01-01' AND '2110-12-30' THEN yearweek(day) END AS INTEGER) AS iso_week,
       count(*) AS line_count, sum(quantity) AS quantity,
       sum(grossamount) AS gross_amount, sum(salesamount) AS sales_amount
FROM raw_invoice_detail
JOIN (
    SELECT invoiceid, 'invoice' AS date_role, transdate AS day FROM raw_invoice
    UNION ALL SELECT invoiceid, 'due', duedate FROM raw_invoice
    UNION ALL SELECT invoiceid, 'ship', shipdate FROM raw_invoice
) USING (invoiceid)
GROUP BY ALL

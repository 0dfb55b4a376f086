SELECT invoiceid, interval_start, interval_start + 7 AS interval_end, transdate,
       'invoice_' || strftime(interval_start, '%Y%m%d') || '_' || strftime(interval_start + 7, '%Y%m%d') AS batch_name
FROM (
    SELECT invoiceid, transdate, transdate - CAST(unnest(range(8)) AS INTEGER) AS interval_start
    FROM raw_invoice
)
WHERE dayofweek(interval_start) = 0

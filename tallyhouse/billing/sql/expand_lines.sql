SELECT invoiceid, CAST(unnest(generate_series(1, slot_count)) AS INTEGER) AS line_no,
       slot_count, invoicenumber, branchid
FROM (SELECT *, CAST(2 + (invoiceid % 4 + 4) % 4 AS INTEGER) AS slot_count FROM raw_invoice)

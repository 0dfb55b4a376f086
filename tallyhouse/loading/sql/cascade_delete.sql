WITH purged AS (
    SELECT invoiceid FROM raw_invoice WHERE transdate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT 'invoice' AS entity, invoiceid AS row_id, invoiceid, totalamount AS amount
FROM raw_invoice ANTI JOIN purged USING (invoiceid)
UNION ALL
SELECT 'invoiceDetail', detailid, invoiceid, salesamount
FROM raw_invoice_detail ANTI JOIN purged USING (invoiceid)

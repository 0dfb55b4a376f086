WITH sold AS (
    SELECT CAST(date_trunc('month', transdate) AS DATE) AS month_start, itemid, currencycode, salesamount,
           salesglaccountno, cogsglaccountno, inventoryglaccountno, vendorprice, coalesce(rate > 0, false) AS has_rate,
           round(CAST(salesamount AS DECIMAL(38, 6)) * rate, 6) AS revenue,
           round(CAST(quantity AS DECIMAL(38, 6)) * unitratio, 6) AS base_quantity
    FROM raw_invoice_detail JOIN raw_invoice USING (invoiceid) LEFT JOIN raw_item ON id = itemid
), costs AS (
    SELECT month_start, cogsglaccountno, inventoryglaccountno, round(sum(base_quantity) * vendorprice, 6) AS cost
    FROM sold WHERE has_rate GROUP BY month_start, itemid, cogsglaccountno, inventoryglaccountno, vendorprice
), entries (month_start, account_role, account_no, currencycode, debit, credit, open_lines, open_amount) AS (
    SELECT month_start, 'receivable', NULL, NULL, revenue, 0, 0, 0 FROM sold WHERE has_rate
    UNION ALL SELECT month_start, 'sales', salesglaccountno, NULL, 0, revenue, 0, 0 FROM sold WHERE has_rate
    UNION ALL SELECT month_start, 'cogs', cogsglaccountno, NULL, cost, 0, 0, 0 FROM costs
    UNION ALL SELECT month_start, 'inventory', inventoryglaccountno, NULL, 0, cost, 0, 0 FROM costs
    UNION ALL SELECT month_start, 'unconverted', NULL, currencycode, 0, 0, 1, salesamount FROM sold WHERE NOT has_rate
    UNION ALL SELECT month_start, 'uncosted', NULL, NULL, 0, 0, 1, revenue
    FROM sold WHERE has_rate AND (base_quantity IS NULL OR vendorprice IS NULL)
)
SELECT month_start, account_role, account_no, currencycode, sum(debit) AS debit, sum(credit) AS credit,
       CAST(sum(open_lines) AS BIGINT) AS open_lines, coalesce(sum(open_amount), 0) AS open_amount
FROM entries
WHERE debit IS NOT NULL AND credit IS NOT NULL
GROUP BY ALL

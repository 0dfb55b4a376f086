WITH shipped AS (
    SELECT d.warehouseid AS warehouse_nk, h.shipdate AS date_day, d.detailid, d.salesamount
    FROM raw_invoice_detail d
    JOIN raw_invoice h USING (invoiceid)
    WHERE d.warehouseid IN (SELECT id FROM raw_warehouse) AND h.shipdate BETWEEN '2010-01-01' AND '2110-12-30'
),
days AS (
    SELECT warehouse_nk, CAST(unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM shipped
    GROUP BY warehouse_nk
),
daily AS (
    SELECT warehouse_nk, date_day, count(detailid) AS line_count, sum(coalesce(salesamount, 0)) AS sales_amount
    FROM days
    LEFT JOIN shipped USING (warehouse_nk, date_day)
    GROUP BY ALL
)
SELECT *,
       sum(sales_amount) OVER (PARTITION BY warehouse_nk ORDER BY date_day RANGE INTERVAL 6 DAY PRECEDING) AS sales_7_days,
       sum(sales_amount) OVER (PARTITION BY warehouse_nk ORDER BY date_day RANGE INTERVAL 27 DAY PRECEDING) AS sales_28_days
FROM daily

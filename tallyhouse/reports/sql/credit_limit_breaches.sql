WITH owed AS (
    SELECT customerid, sum(round(outstanding * coalesce(rate, 1), 6)) AS exposure,
           CAST(DATE '2026-02-28' - min(transdate) AS INTEGER) AS oldest_days
    FROM raw_invoice
    WHERE outstanding > 0
    GROUP BY customerid
)
SELECT id AS customer_nk, exposure, oldest_days,
       coalesce(customerlimitamount AND exposure > customerlimitamountvalue, false) AS over_amount,
       coalesce(customerlimitage AND oldest_days > customerlimitagevalue, false) AS over_age
FROM raw_customer
JOIN owed ON customerid = id
WHERE over_amount OR over_age

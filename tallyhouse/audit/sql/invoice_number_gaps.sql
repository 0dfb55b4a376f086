WITH serials AS (
    SELECT DISTINCT regexp_replace(invoicenumber, '[0-9]+$', '') AS series,
                    CAST(regexp_extract(invoicenumber, '[0-9]+$') AS BIGINT) AS serial
    FROM raw_invoice
    WHERE length(regexp_extract(invoicenumber, '[0-9]+$')) BETWEEN 1 AND 18
)
SELECT series, serial + 1 AS first_missing, next - 1 AS last_missing, next - serial - 1 AS missing_count
FROM (SELECT *, lead(serial) OVER (PARTITION BY series ORDER BY serial) AS next FROM serials)
WHERE next > serial + 1

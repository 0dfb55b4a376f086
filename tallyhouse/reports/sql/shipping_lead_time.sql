SELECT branchid, CAST(date_trunc('month', transdate) AS DATE) AS month_start,
       count(*) FILTER (days >= 0) AS shipped,
       count(*) FILTER (days < 0) AS shipped_early,
       count(*) FILTER (days IS NULL) AS unshipped,
       avg(days) FILTER (days >= 0) AS mean_days,
       (list(days ORDER BY days) FILTER (days >= 0))[CAST(ceil(0.5 * shipped) AS BIGINT)] AS median_days,
       (list(days ORDER BY days) FILTER (days >= 0))[CAST(ceil(0.9 * shipped) AS BIGINT)] AS p90_days
FROM (SELECT *, CAST(shipdate - transdate AS INTEGER) AS days FROM raw_invoice WHERE transdate IS NOT NULL)
GROUP BY branchid, month_start

WITH days AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2010-01-01', DATE '2110-12-31', INTERVAL 1 DAY)
), sales AS (
    SELECT transdate AS day, count(*) AS lines, sum(quantity) AS units, sum(grossamount) AS gross,
           sum(salesamount) AS net
    FROM raw_invoice_detail JOIN raw_invoice USING (invoiceid)
    GROUP BY ALL
)
SELECT md5(CAST(day AS VARCHAR)) AS id, day AS date_day,
       CAST(dayofweek(day) AS INTEGER) AS day_of_week, dayname(day) AS day_of_week_name,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(dayofyear(day) AS INTEGER) AS day_of_year,
       CAST(weekofyear(day) AS INTEGER) AS week_of_year, CAST(yearweek(day) AS INTEGER) AS iso_week_of_year,
       CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name, strftime(day, '%b') AS month_name_short,
       CAST(quarter(day) AS INTEGER) AS quarter, CAST(year(day) AS INTEGER) AS year,
       isodow(day) > 5 AS is_weekend, isodow(day) <= 5 AS is_weekday,
       dayofmonth(day) = 1 AS is_month_start, day = last_day(day) AS is_month_end,
       strftime(day, '%m-%d') IN ('01-01', '04-01', '07-01', '10-01') AS is_quarter_start,
       strftime(day, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31') AS is_quarter_end,
       dayofyear(day) = 1 AS is_year_start, strftime(day, '%m-%d') = '12-31' AS is_year_end,
       coalesce(lines, 0) AS line_count, coalesce(units, 0) AS quantity,
       coalesce(gross, 0) AS gross_amount, coalesce(net, 0) AS sales_amount
FROM days LEFT JOIN sales USING (day)

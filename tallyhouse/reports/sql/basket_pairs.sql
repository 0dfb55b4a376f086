WITH contents AS (
    SELECT DISTINCT invoiceid, itemid FROM raw_invoice_detail WHERE quantity > 0 AND itemid IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS baskets FROM contents
)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT invoiceid) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.invoiceid = b.invoiceid AND a.itemid < b.itemid
GROUP BY a.itemid, b.itemid, a.baskets, b.baskets
HAVING count(*) >= 3

WITH RECURSIVE contents AS (
    SELECT DISTINCT invoiceid, itemid FROM raw_invoice_detail WHERE quantity > 0 AND itemid IS NOT NULL
),
baskets AS (
    SELECT count(DISTINCT invoiceid) AS total FROM contents
),
occurrences(invoiceid, items) AS (
    SELECT invoiceid, [itemid]
    FROM contents
    QUALIFY count(*) OVER (PARTITION BY itemid) >= (SELECT greatest(5, total / 5000) FROM baskets)
    UNION ALL
    SELECT o.invoiceid, list_append(o.items, c.itemid)
    FROM occurrences o
    JOIN contents c ON c.invoiceid = o.invoiceid AND c.itemid > o.items[-1]
    WHERE len(o.items) < 4
    QUALIFY count(*) OVER (PARTITION BY o.items, c.itemid) >= (SELECT greatest(5, total / 5000) FROM baskets)
)
SELECT array_to_string(items, ',') AS item_set, CAST(len(items) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT total FROM baskets) AS support
FROM occurrences
GROUP BY items

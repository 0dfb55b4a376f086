WITH RECURSIVE categories AS (
    SELECT 'customer' AS tree, id, name, parentname FROM raw_customer_category
    UNION ALL
    SELECT 'item', id, name, parentname FROM raw_item_category
),
above(tree, id, name, distance) AS (
    SELECT tree, id, parentname, 1 FROM categories
    UNION
    SELECT a.tree, a.id, c.parentname, a.distance + 1
    FROM above a
    JOIN categories c ON c.tree = a.tree AND c.name = a.name
    WHERE a.distance <= (SELECT count(*) FROM categories)
)
SELECT tree, id AS category_id, name AS ancestor_name, min(distance) AS distance,
       EXISTS (SELECT 1 FROM categories c WHERE c.tree = reached.tree AND c.name = reached.name) AS has_row
FROM (SELECT * FROM above UNION ALL SELECT tree, id, name, 0 FROM categories) reached
WHERE name IS NOT NULL
GROUP BY tree, id, name

WITH RECURSIVE contacts AS (
    SELECT *
    FROM (
        SELECT id, 'email' AS kind,
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
        FROM raw_customer
        UNION ALL SELECT id, 'phone', regexp_replace(mobilephone, '[^0-9]', '', 'g') FROM raw_customer
        UNION ALL SELECT id, 'tax', regexp_replace(npwpno, '[^0-9]', '', 'g') FROM raw_customer
    )
    WHERE replace(contact, '0', '') <> ''
),
reached(id, other) AS (
    SELECT id, id FROM raw_customer
    UNION
    SELECT r.id, b.id
    FROM reached r
    JOIN contacts a ON a.id = r.other
    JOIN contacts b ON b.kind = a.kind AND b.contact = a.contact
)
SELECT id AS customer_nk, min(other) AS group_id, count(*) AS group_size
FROM reached
GROUP BY id

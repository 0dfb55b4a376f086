SELECT h.invoiceid,
       CASE WHEN regexp_full_match(c.termname, 'Net [0-9]{1,3}') THEN CAST(c.termname[5:] AS INTEGER)
            ELSE 14 END AS term_days,
       'Net ' || term_days AS payment_term_name,
       h.transdate + term_days AS due_date,
       h.transdate + CAST(1 + (h.invoiceid % 3 + 3) % 3 AS INTEGER) AS ship_date
FROM raw_invoice h
LEFT JOIN raw_customer c ON c.id = h.customerid

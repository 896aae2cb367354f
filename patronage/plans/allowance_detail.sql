WITH g AS (
    SELECT * FROM allowance_limit
    WHERE program = '880000000010' AND start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
), ledger AS (
    SELECT customer_id, use_date, store_id, till_no, receipt_no, coalesce(allowance, 0) AS allowance,
           coalesce(gross, 0) AS gross, coalesce(eligible, 0) AS eligible,
           coalesce(discount, 0) AS discount, coalesce(net, 0) AS net
    FROM allowance_use
    WHERE program = '880000000010' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    UNION
    SELECT customer_id, use_date, store_id, till_no, receipt_no, -coalesce(allowance, 0),
           coalesce(gross, 0), coalesce(eligible, 0), coalesce(discount, 0), coalesce(net, 0)
    FROM allowance_cancel
    WHERE program = '880000000010' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
)
SELECT g.customer_id, g.home_store_id, g.grade_code,
       CASE g.grade_code
        WHEN '19' THEN 'AVE-BLACK' WHEN '21' THEN 'AVE-EMERALD' WHEN '2A' THEN 'AVE-PURPLE1'
        WHEN '22' THEN 'AVE-PURPLE2' WHEN '2B' THEN 'AVE-PURPLE3' WHEN '23' THEN 'AVE-PURPLE4'
        WHEN '24' THEN 'AVE-ORANGE' WHEN '25' THEN 'AVE-ORANGE' WHEN '26' THEN 'AVE-ORANGE'
        WHEN '5A' THEN 'AVE-GREEN1' WHEN '51' THEN 'AVE-GREEN2' WHEN '52' THEN 'AVE-GREEN3'
        WHEN '53' THEN 'PRE-GREEN' ELSE 'Customer' END AS grade_label,
       g.start_date, g.max_rate, coalesce(g.base, 0) AS base, coalesce(g.extra, 0) AS extra,
       coalesce(g.base, 0) + coalesce(g.extra, 0) AS total, l.use_date,
       CASE WHEN length(l.store_id) < 4 THEN lpad(l.store_id, 4, '0') ELSE l.store_id END AS store_id,
       CASE WHEN length(CAST(l.till_no AS VARCHAR)) < 4 THEN lpad(CAST(l.till_no AS VARCHAR), 4, '0')
            ELSE CAST(l.till_no AS VARCHAR) END AS till_no,
       CASE WHEN length(CAST(l.receipt_no AS VARCHAR)) < 4 THEN lpad(CAST(l.receipt_no AS VARCHAR), 4, '0')
            ELSE CAST(l.receipt_no AS VARCHAR) END AS receipt_no,
       l.allowance, l.gross, l.eligible, l.discount, l.net
FROM g LEFT JOIN ledger l ON l.customer_id = g.customer_id

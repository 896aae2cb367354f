WITH g AS (
    SELECT * FROM allowance_limit
    WHERE program = '880000000010' AND start_date >= DATE '2022-01-01' AND home_store_id <> '0000'
), totals AS (
    SELECT customer_id, home_store_id,
           arg_max(grade_code, (start_date, grade_code)) AS grade,
           max(max_rate) AS max_rate, sum(coalesce(base, 0)) + sum(coalesce(extra, 0)) AS total
    FROM g GROUP BY customer_id, home_store_id
), ledger AS (
    SELECT customer_id, use_date, store_id, till_no, receipt_no, coalesce(allowance, 0) AS allowance,
           coalesce(gross, 0), coalesce(eligible, 0), coalesce(discount, 0), coalesce(net, 0)
    FROM allowance_use
    WHERE program = '880000000010' AND use_date BETWEEN DATE '2022-03-01' AND DATE '2022-12-31'
    UNION
    SELECT customer_id, use_date, store_id, till_no, receipt_no, -coalesce(allowance, 0),
           coalesce(gross, 0), coalesce(eligible, 0), coalesce(discount, 0), coalesce(net, 0)
    FROM allowance_cancel
    WHERE program = '880000000010' AND use_date BETWEEN DATE '2022-03-01' AND DATE '2022-12-31'
), measured AS (
    SELECT t.*,
           coalesce((SELECT sum(allowance) FROM ledger l WHERE l.customer_id = t.customer_id), 0) AS used,
           coalesce((SELECT sum(allowance) FROM ledger l
                     WHERE l.customer_id = t.customer_id AND l.store_id = t.home_store_id), 0) AS home_used
    FROM totals t
)
SELECT customer_id, home_store_id, grade, max_rate, CAST(total AS BIGINT) AS total,
       CAST(used AS BIGINT) AS used,
       CASE WHEN used = 0 OR total = 0 THEN 0.0
            ELSE sign(used) * sign(total) * ((2 * abs(used) * 100 * 10 + abs(total)) // (2 * abs(total))) / 10.0 END AS used_pct,
       CAST(home_used AS BIGINT) AS home_used,
       CASE WHEN home_used = 0 OR total = 0 THEN 0.0
            ELSE sign(home_used) * sign(total) * ((2 * abs(home_used) * 100 * 10 + abs(total)) // (2 * abs(total))) / 10.0 END AS home_used_pct
FROM measured

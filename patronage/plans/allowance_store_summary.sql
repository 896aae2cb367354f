WITH ledger AS (
    SELECT customer_id, use_date, store_id, till_no, receipt_no, 'use' AS kind,
           CAST(coalesce(allowance, 0) AS BIGINT) AS allowance, CAST(coalesce(gross, 0) AS BIGINT) AS gross,
           CAST(coalesce(eligible, 0) AS BIGINT) AS eligible, CAST(coalesce(discount, 0) AS BIGINT) AS discount,
           CAST(coalesce(net, 0) AS BIGINT) AS net
    FROM allowance_use
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    UNION ALL
    SELECT customer_id, use_date, store_id, till_no, receipt_no, 'cancel',
           CAST(-coalesce(allowance, 0) AS BIGINT), CAST(coalesce(gross, 0) AS BIGINT),
           CAST(coalesce(eligible, 0) AS BIGINT), CAST(coalesce(discount, 0) AS BIGINT),
           CAST(coalesce(net, 0) AS BIGINT)
    FROM allowance_cancel
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
), usage AS (
    SELECT customer_id, sum(allowance) AS used FROM ledger GROUP BY customer_id
), totals AS (
    SELECT customer_id, home_store_id, max(max_rate) AS max_rate,
           sum(coalesce(base, 0)) AS base, sum(coalesce(extra, 0)) AS extra,
           sum(coalesce(base, 0)) + sum(coalesce(extra, 0)) AS total
    FROM allowance_limit
    WHERE program = '880000000010' AND start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    GROUP BY customer_id, home_store_id
), per AS (
    SELECT t.home_store_id, t.customer_id, t.total, coalesce(u.used, 0) AS used
    FROM totals t LEFT JOIN usage u ON u.customer_id = t.customer_id
), agg AS (
    SELECT home_store_id, count(DISTINCT customer_id) AS holders, sum(total) AS total, sum(used) AS used
    FROM per GROUP BY home_store_id
)
SELECT a.home_store_id, s.store_name, CAST(a.holders AS BIGINT) AS holders,
       CAST(a.total AS BIGINT) AS total, CAST(a.used AS BIGINT) AS used,
       CASE WHEN a.total = 0 THEN 0.0
            ELSE sign(a.used) * sign(a.total) * ((2 * abs(a.used) * 100 * 100 + abs(a.total)) // (2 * abs(a.total))) / 100.0
       END AS used_pct
FROM agg a LEFT JOIN store s ON s.store_id = a.home_store_id

WITH grade AS (
    SELECT DISTINCT customer_id, substr(grade_code, 1, 4) AS grade_group
    FROM customer_month
    WHERE month = DATE '2022-01-01'
      AND substr(grade_code, 1, 4) IN ('1119', '1221', '122A', '1222', '122B', '1223', '1224', '155A', '1551')
)
SELECT l.customer_id, l.home_store_id, g.grade_group, max(l.max_rate) AS max_rate,
       CAST(sum(coalesce(l.base, 0)) AS BIGINT) AS base, CAST(sum(coalesce(l.extra, 0)) AS BIGINT) AS extra,
       CAST(sum(coalesce(l.base, 0)) + sum(coalesce(l.extra, 0)) AS BIGINT) AS total,
       CAST(sum(l.booked_use - l.booked_cancel) AS BIGINT) AS booked_net,
       CAST(sum(coalesce(l.booked_balance, 0)) AS BIGINT) AS booked_balance
FROM allowance_limit l JOIN grade g ON g.customer_id = l.customer_id
WHERE l.program = '880000000010' AND l.start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
GROUP BY l.customer_id, l.home_store_id, g.grade_group

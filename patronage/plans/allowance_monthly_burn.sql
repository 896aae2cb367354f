WITH ledger AS (
    SELECT customer_id, use_date, coalesce(allowance, 0) AS allowance FROM allowance_use
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    UNION ALL
    SELECT customer_id, use_date, -coalesce(allowance, 0) FROM allowance_cancel
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
), totals AS (
    SELECT customer_id, home_store_id, sum(coalesce(base, 0)) + sum(coalesce(extra, 0)) AS total
    FROM allowance_limit
    WHERE program = '880000000010' AND start_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    GROUP BY customer_id, home_store_id
), per AS (
    SELECT t.home_store_id, CAST(date_trunc('month', l.use_date) AS DATE) AS month, sum(l.allowance) AS used
    FROM (SELECT DISTINCT customer_id, home_store_id FROM totals) t
    JOIN ledger l ON l.customer_id = t.customer_id
    GROUP BY 1, 2
), granted AS (
    SELECT home_store_id, sum(total) AS total FROM totals GROUP BY home_store_id
), run AS (
    SELECT p.*, sum(used) OVER (PARTITION BY home_store_id ORDER BY month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_used
    FROM per p
)
SELECT r.home_store_id, r.month, CAST(r.used AS BIGINT) AS used,
       CAST(r.cumulative_used AS BIGINT) AS cumulative_used, CAST(g.total AS BIGINT) AS total,
       CASE WHEN g.total = 0 THEN 0.0
            ELSE sign(r.cumulative_used) * sign(g.total)
                 * ((2 * abs(r.cumulative_used) * 100 * 100 + abs(g.total)) // (2 * abs(g.total))) / 100.0
       END AS cumulative_pct
FROM run r JOIN granted g ON g.home_store_id = r.home_store_id

WITH snapshots AS (
    SELECT DISTINCT customer_id, month, grade_code, is_primary, home_store_id FROM customer_month
), numbered AS (
    SELECT *, date_diff('month', DATE '2000-01-01', month) - row_number() OVER (
        PARTITION BY customer_id, grade_code, is_primary, home_store_id ORDER BY month) AS run
    FROM snapshots
)
SELECT customer_id, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       grade_code, is_primary, home_store_id
FROM numbered GROUP BY customer_id, run, grade_code, is_primary, home_store_id

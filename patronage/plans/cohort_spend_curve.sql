WITH lines AS (
    SELECT DISTINCT customer_id, sale_date, store_id, till_no, receipt_no, line_no, amount
    FROM purchase_line
    WHERE sale_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' AND channel = '1'
), daily AS (
    SELECT l.customer_id, l.sale_date, sum(l.amount) AS amount
    FROM lines l
    WHERE EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = l.customer_id
                    AND c.month = CAST(date_trunc('month', l.sale_date) AS DATE))
    GROUP BY l.customer_id, l.sale_date
), firsts AS (
    SELECT customer_id, min(sale_date) AS first_date FROM daily GROUP BY customer_id
), per AS (
    SELECT strftime(f.first_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - f.first_date) / 30.0) AS INTEGER) AS period_index,
           count(DISTINCT d.customer_id) AS customers, sum(d.amount) AS spend
    FROM daily d JOIN firsts f ON f.customer_id = d.customer_id
    GROUP BY 1, 2
), sized AS (
    SELECT *, max(customers) FILTER (WHERE period_index = 0) OVER (PARTITION BY cohort) AS cohort_size,
           sum(spend) OVER (PARTITION BY cohort ORDER BY period_index
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spend
    FROM per
)
SELECT cohort, period_index, CAST(customers AS BIGINT) AS customers,
       CAST(cohort_size AS BIGINT) AS cohort_size, CAST(spend AS BIGINT) AS spend,
       CAST(cumulative_spend AS BIGINT) AS cumulative_spend,
       CAST(cumulative_spend AS BIGINT) / cohort_size AS spend_per_member
FROM sized

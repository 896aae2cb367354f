WITH days AS (
    SELECT DISTINCT p.customer_id, p.sale_date
    FROM purchase_line p
    WHERE p.sale_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
      AND p.channel = '1'
      AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), firsts AS (
    SELECT customer_id, min(sale_date) AS first_date FROM days GROUP BY customer_id
), activity AS (
    SELECT d.customer_id, d.sale_date, strftime(f.first_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - f.first_date) / 30.0) AS INTEGER) AS period_index
    FROM days d JOIN firsts f ON f.customer_id = d.customer_id
)
SELECT customer_id, sale_date, cohort, period_index FROM activity

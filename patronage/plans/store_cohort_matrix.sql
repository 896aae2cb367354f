WITH days AS (
    SELECT DISTINCT p.customer_id, p.sale_date
    FROM purchase_line p
    WHERE p.sale_date BETWEEN DATE '2020-07-01' AND DATE '2022-06-30'
      AND p.store_id = '0001' AND p.channel = '1'
      AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), firsts AS (
    SELECT customer_id, min(sale_date) AS first_date FROM days GROUP BY customer_id
), counts AS (
    SELECT strftime(f.first_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - f.first_date) / 30.0) AS INTEGER) AS period_index,
           count(DISTINCT d.customer_id) AS customers
    FROM days d JOIN firsts f ON f.customer_id = d.customer_id GROUP BY 1, 2
), kept AS (
    SELECT cohort FROM (SELECT cohort, row_number() OVER (ORDER BY cohort) AS r
                        FROM (SELECT DISTINCT cohort FROM counts)) WHERE r > 6
)
SELECT c.cohort, c.period_index, CAST(c.customers AS BIGINT) AS customers,
       CAST(z.customers AS BIGINT) AS cohort_size, c.customers / z.customers AS rate
FROM counts c JOIN counts z ON z.cohort = c.cohort AND z.period_index = 0
WHERE c.cohort IN (SELECT cohort FROM kept)

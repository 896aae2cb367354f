WITH active AS (
    SELECT p.* FROM purchase_line p
    WHERE p.sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31'
      AND p.business_type = '01' AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), days AS (
    SELECT DISTINCT customer_id, sale_date FROM active
), entry AS (
    SELECT a.customer_id, min(a.sale_date) AS entry_date
    FROM active a JOIN store_item s ON s.store_id = a.store_id AND s.item_id = a.item_id
    WHERE s.division = '16' GROUP BY a.customer_id
), counts AS (
    SELECT strftime(e.entry_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - e.entry_date) / 30.0) AS INTEGER) AS period_index,
           count(DISTINCT d.customer_id) AS customers
    FROM days d JOIN entry e ON e.customer_id = d.customer_id GROUP BY 1, 2
)
SELECT c.cohort, c.period_index, CAST(c.customers AS BIGINT) AS customers,
       CAST(z.customers AS BIGINT) AS cohort_size, c.customers / z.customers AS rate
FROM counts c JOIN counts z ON z.cohort = c.cohort AND z.period_index = 0

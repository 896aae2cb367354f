WITH days AS (
    SELECT DISTINCT p.customer_id, p.sale_date
    FROM purchase_line p
    JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
    WHERE p.sale_date BETWEEN DATE '2020-12-01' AND DATE '2022-11-30'
      AND substr(p.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222',
                                         '1223', '1224', '1551', '1552')
      AND ((s.division = '16' AND s.team = '13' AND s.section = 'B')
        OR (s.division = '16' AND s.team = '14' AND s.section = 'A'))
      AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), firsts AS (
    SELECT customer_id, min(sale_date) AS first_date FROM days GROUP BY customer_id
), activity AS (
    SELECT d.customer_id, d.sale_date, strftime(f.first_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - f.first_date) / 30.0) AS INTEGER) AS period_index
    FROM days d JOIN firsts f ON f.customer_id = d.customer_id
), members AS (
    SELECT DISTINCT customer_id FROM activity WHERE cohort = '202201' AND period_index = 3
)
SELECT customer_id FROM members

WITH days AS (
    SELECT DISTINCT p.customer_id, p.sale_date
    FROM purchase_line p
    JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
    WHERE p.sale_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
      AND p.store_id IN ('0001', '0002', '0005') AND p.channel = '1'
      AND s.division IN ('13', '14') AND s.team IN ('41', '45')
      AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), firsts AS (
    SELECT customer_id, min(sale_date) AS first_date FROM days GROUP BY customer_id
), counts AS (
    SELECT strftime(f.first_date, '%Y%m') AS cohort,
           CAST(floor((d.sale_date - f.first_date) / 30.0) AS INTEGER) AS k,
           count(DISTINCT d.customer_id) AS n
    FROM days d JOIN firsts f ON f.customer_id = d.customer_id GROUP BY 1, 2
), kept AS (
    SELECT cohort FROM (SELECT cohort, row_number() OVER (ORDER BY cohort) AS r
                        FROM (SELECT DISTINCT cohort FROM counts)) WHERE r > 12
)
SELECT cohort, CAST(max(n) FILTER (WHERE k = 0) AS BIGINT) AS cohort_size,
       max(n) FILTER (WHERE k = 1) / max(n) FILTER (WHERE k = 0) AS p1,
       max(n) FILTER (WHERE k = 2) / max(n) FILTER (WHERE k = 0) AS p2,
       max(n) FILTER (WHERE k = 3) / max(n) FILTER (WHERE k = 0) AS p3,
       max(n) FILTER (WHERE k = 4) / max(n) FILTER (WHERE k = 0) AS p4,
       max(n) FILTER (WHERE k = 5) / max(n) FILTER (WHERE k = 0) AS p5,
       max(n) FILTER (WHERE k = 6) / max(n) FILTER (WHERE k = 0) AS p6,
       max(n) FILTER (WHERE k = 7) / max(n) FILTER (WHERE k = 0) AS p7,
       max(n) FILTER (WHERE k = 8) / max(n) FILTER (WHERE k = 0) AS p8,
       max(n) FILTER (WHERE k = 9) / max(n) FILTER (WHERE k = 0) AS p9,
       max(n) FILTER (WHERE k = 10) / max(n) FILTER (WHERE k = 0) AS p10,
       max(n) FILTER (WHERE k = 11) / max(n) FILTER (WHERE k = 0) AS p11
FROM counts WHERE cohort IN (SELECT cohort FROM kept) GROUP BY cohort

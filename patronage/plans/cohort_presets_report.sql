WITH lines AS (
    SELECT l.*, i.division, i.team, i.section FROM purchase_line l
    LEFT JOIN store_item i ON i.store_id = l.store_id AND i.item_id = l.item_id
    WHERE EXISTS (SELECT 1 FROM customer_month m
                  WHERE m.customer_id = l.customer_id AND m.month = date_trunc('month', l.sale_date))
), chosen AS (
    SELECT 'store' AS preset, customer_id, sale_date, true AS enters FROM lines
    WHERE sale_date BETWEEN DATE '2020-07-01' AND DATE '2022-06-30' AND store_id = '0001' AND channel = '1'
    UNION ALL
    SELECT 'furniture', customer_id, sale_date, true FROM lines
    WHERE sale_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' AND store_id IN ('0001', '0002', '0005')
      AND channel = '1' AND division IN ('13', '14') AND team IN ('41', '45')
    UNION ALL
    SELECT 'food', customer_id, sale_date, true FROM lines
    WHERE sale_date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31' AND store_id IN ('0001', '0002', '0005')
      AND channel = '1' AND division = '22' AND team IN ('34', '39', '40')
    UNION ALL
    SELECT 'fashion', customer_id, sale_date, true FROM lines
    WHERE sale_date BETWEEN DATE '2020-12-01' AND DATE '2022-11-30'
      AND left(grade_code, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223', '1224', '1551', '1552')
      AND (division, team, section) IN (('16', '13', 'B'), ('16', '14', 'A'))
    UNION ALL
    SELECT 'luxury', customer_id, sale_date, true FROM lines
    WHERE sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31' AND business_type = '01'
      AND division = '12' AND team IN ('52', '53')
    UNION ALL
    SELECT 'entry', customer_id, sale_date, coalesce(division = '16', false) FROM lines
    WHERE sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31' AND business_type = '01'
), firsts AS (
    SELECT preset, customer_id, min(sale_date) AS f FROM chosen WHERE enters GROUP BY preset, customer_id
), counts AS (
    SELECT c.preset, strftime(f, '%Y%m') AS cohort, CAST(floor((c.sale_date - f) / 30.0) AS INTEGER) AS period_index,
           count(DISTINCT c.customer_id) AS customers
    FROM chosen c JOIN firsts ON firsts.preset = c.preset AND firsts.customer_id = c.customer_id
    GROUP BY 1, 2, 3
)
SELECT c.*, z.customers AS cohort_size, c.customers / z.customers AS rate
FROM counts c JOIN counts z ON z.preset = c.preset AND z.cohort = c.cohort AND z.period_index = 0

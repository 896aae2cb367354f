WITH premium AS (
    SELECT DISTINCT customer_id, home_store_id,
           CASE WHEN left(grade_code, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
                WHEN left(grade_code, 4) = '1221' THEN 'MVG_L'
                WHEN left(grade_code, 4) = '1222' THEN 'MVG_P'
                WHEN left(grade_code, 4) = '1223' THEN 'MVG_C'
                WHEN left(grade_code, 4) = '1224' THEN 'MVG_A'
                WHEN left(grade_code, 4) = '1551' THEN 'VIP+'
                WHEN left(grade_code, 4) = '1552' THEN 'VIP' END AS tier
    FROM customer_month WHERE month = DATE '2022-12-01' AND is_primary
), lines AS (
    SELECT DISTINCT * FROM purchase_line p
    WHERE sale_date BETWEEN DATE '2021-12-01' AND DATE '2022-12-31' AND business_type = '01' AND channel = '1'
      AND EXISTS (SELECT 1 FROM customer_month c WHERE c.customer_id = p.customer_id
                  AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), habits AS (
    SELECT customer_id, max(sale_date) AS last_date, DATE '2022-12-31' - max(sale_date) AS days_away,
           (max(sale_date) - min(sale_date)) / (count(DISTINCT sale_date) - 1) AS cycle,
           CAST(sum(amount) AS BIGINT) AS amount
    FROM lines GROUP BY customer_id HAVING count(DISTINCT sale_date) >= 3
)
SELECT customer_id, home_store_id, tier, last_date, CAST(days_away AS INTEGER) AS days_away, cycle, amount
FROM premium JOIN habits USING (customer_id)
WHERE tier IS NOT NULL AND days_away > cycle

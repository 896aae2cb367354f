WITH scope AS (
    SELECT DISTINCT p.customer_id, p.sale_date, p.store_id, p.till_no, p.receipt_no, p.line_no, p.amount
    FROM purchase_line p
    JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
    WHERE p.sale_date BETWEEN DATE '2021-07-01' AND DATE '2022-12-31'
      AND p.business_type = '01' AND s.division = '12' AND s.team IN ('52', '53')
      AND EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = p.customer_id
                    AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE))
), members AS (
    SELECT customer_id FROM scope GROUP BY customer_id
    HAVING strftime(min(sale_date), '%Y%m') = '202108'
), daily AS (
    SELECT s.customer_id, s.sale_date, sum(s.amount) AS amount
    FROM scope s JOIN members m ON m.customer_id = s.customer_id
    GROUP BY s.customer_id, s.sale_date
), snap AS (
    SELECT customer_id, month,
           max(CASE WHEN sex IS NULL OR sex IN ('#', '~') THEN '99' ELSE sex END) AS sex,
           max(CASE
        WHEN NOT coalesce(regexp_full_match(age, '[0-9]+'), false) THEN '99s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 20 THEN '10s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 100
            THEN CAST(CAST(floor(TRY_CAST(age AS DECIMAL(38, 0)) / 10) AS INTEGER) AS VARCHAR) || '0s'
        ELSE '99s' END) AS age_band,
           max(CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END) AS tier
    FROM customer_month GROUP BY customer_id, month
)
SELECT d.customer_id, d.sale_date, s.sex, s.age_band, s.tier, CAST(d.amount AS BIGINT) AS amount,
       1 AS days
FROM daily d JOIN snap s ON s.customer_id = d.customer_id
                        AND s.month = CAST(date_trunc('month', d.sale_date) AS DATE)

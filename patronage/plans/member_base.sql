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
), before AS (
    SELECT customer_id, min(CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN '1.AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN '2.MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN '3.MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN '4.MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN '5.MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN '6.VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN '7.VIP'
        ELSE '8.NON_EXCLL' END) AS tier
    FROM customer_month WHERE month = DATE '2021-12-01' GROUP BY customer_id
), after AS (
    SELECT customer_id, min(CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN '1.AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN '2.MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN '3.MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN '4.MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN '5.MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN '6.VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN '7.VIP'
        ELSE '8.NON_EXCLL' END) AS tier
    FROM customer_month WHERE month = DATE '2022-01-01' GROUP BY customer_id
), attrs AS (
    SELECT customer_id, max(sex) AS sex, max(CASE
        WHEN NOT coalesce(regexp_full_match(age, '[0-9]+'), false) THEN '99s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 20 THEN '10s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 100
            THEN CAST(CAST(floor(TRY_CAST(age AS DECIMAL(38, 0)) / 10) AS INTEGER) AS VARCHAR) || '0s'
        ELSE '99s' END) AS age_band
    FROM customer_month GROUP BY customer_id
), tr AS (
    SELECT m.customer_id, coalesce(b.tier, '8.NON_EXCLL') AS tier_before,
           coalesce(a.tier, '8.NON_EXCLL') AS tier_after
    FROM members m LEFT JOIN before b ON b.customer_id = m.customer_id
    LEFT JOIN after a ON a.customer_id = m.customer_id
)
SELECT tr.customer_id, tr.tier_after, tr.tier_before,
       tr.tier_before <> '8.NON_EXCLL' AND tr.tier_after <> '8.NON_EXCLL' AS premium_in_both,
       x.sex, x.age_band
FROM tr LEFT JOIN attrs x ON x.customer_id = tr.customer_id

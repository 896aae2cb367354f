WITH served AS (
    SELECT customer_id, visit_date, unnest(drinks) AS code FROM lounge_visit
), drink AS (
    SELECT DISTINCT code, name FROM perk_catalog WHERE kind = 'drink'
), snap AS (
    SELECT DISTINCT customer_id, month, grade_code FROM customer_month
)
SELECT v.customer_id, CASE
        WHEN substr(s.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(s.grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(s.grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(s.grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(s.grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(s.grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(s.grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier,
       v.visit_date AS benefit_date, strftime(v.visit_date, '%Y%m') AS month,
       CASE WHEN substr(s.grade_code, 1, 4) IN ('1551', '1552') THEN 'VIP_Bar_Service' ELSE 'Lounge_Service' END AS category,
       5000 * count(*) AS cost, max(d.name) AS note
FROM served v
JOIN drink d ON d.code = v.code
JOIN snap s ON s.customer_id = v.customer_id AND s.month = CAST(date_trunc('month', v.visit_date) AS DATE)
WHERE v.visit_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  AND substr(s.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223', '1224', '1551', '1552')
GROUP BY v.customer_id, v.visit_date, s.grade_code

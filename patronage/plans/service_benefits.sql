WITH service AS (
    SELECT DISTINCT code, name FROM perk_catalog WHERE kind = 'service'
), snap AS (
    SELECT DISTINCT customer_id, month, grade_code FROM customer_month
)
SELECT DISTINCT u.customer_id, CASE
        WHEN substr(s.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(s.grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(s.grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(s.grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(s.grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(s.grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(s.grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier,
       u.use_date AS date, strftime(u.use_date, '%Y%m') AS month, 'rental and storage' AS category,
       5000 AS cost, v.name AS note, u.serial, u.store_id
FROM service_use u
JOIN service v ON v.code = u.service_code
JOIN snap s ON s.customer_id = u.customer_id AND s.month = CAST(date_trunc('month', u.use_date) AS DATE)
WHERE u.is_member AND u.use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'

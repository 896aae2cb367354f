WITH reward AS (
    SELECT DISTINCT program, year, round, class, code, name FROM perk_catalog WHERE kind = 'reward'
), snap AS (
    SELECT DISTINCT customer_id, month, grade_code FROM customer_month
)
SELECT p.customer_id, CASE
        WHEN substr(s.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(s.grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(s.grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(s.grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(s.grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(s.grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(s.grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier,
       p.perk_date AS date, strftime(p.perk_date, '%Y%m') AS month,
       CASE WHEN p.class = '0007' THEN 'point discount'
            WHEN p.class IN ('0001', '0002', '0003', '0004', '0005', '0006', '0009') THEN 'premium service' END AS category,
       p.points AS cost, r.name AS note, p.serial AS request_no
FROM tier_perk p
JOIN reward r USING (program, year, round, class, code)
JOIN snap s ON s.customer_id = p.customer_id AND s.month = CAST(date_trunc('month', p.perk_date) AS DATE)
WHERE p.kind = 'reward' AND p.perk_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'

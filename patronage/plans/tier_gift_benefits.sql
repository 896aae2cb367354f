WITH gift AS (
    SELECT DISTINCT program, year, round, grade, class, code, name, unit_cost FROM perk_catalog WHERE kind = 'tier_gift'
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
       CASE p.class WHEN '10' THEN 'free parking' WHEN '30' THEN 'anniversary gift' ELSE 'voucher' END AS category,
       coalesce(g.unit_cost, 0) AS cost,
       CASE WHEN p.class = '60' THEN 'loyalty mileage gift' ELSE g.name END AS note, p.serial
FROM tier_perk p
JOIN gift g USING (program, year, round, grade, class, code)
JOIN snap s ON s.customer_id = p.customer_id AND s.month = CAST(date_trunc('month', p.perk_date) AS DATE)
WHERE p.kind = 'tier_gift' AND p.class IN ('10', '30', '60') AND p.withdrawn = false AND p.perk_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'

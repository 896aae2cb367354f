WITH gift AS (
    SELECT DISTINCT code, gift_class, unit_cost FROM perk_catalog
    WHERE kind = 'gift' AND store_id = '' AND program = '' AND year = '' AND round = '' AND grade = '' AND class = ''
), event AS (
    SELECT DISTINCT code, store_id, name FROM perk_catalog
    WHERE kind = 'event' AND program = '' AND year = '' AND round = '' AND grade = '' AND class = ''
), known_class AS (
    SELECT DISTINCT TRY_CAST(code AS INT) AS gift_class FROM perk_catalog
    WHERE kind = 'gift_class' AND store_id = '' AND program = '' AND year = '' AND round = '' AND grade = ''
      AND class = ''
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
       p.pay_date AS benefit_date, strftime(p.pay_date, '%Y%m') AS month,
       CASE WHEN g.gift_class = 1 THEN 'gift' WHEN g.gift_class = 11 THEN 'loyalty points' ELSE 'voucher' END AS category,
       coalesce(g.unit_cost, 0) AS cost, e.name AS note, p.store_id, p.event_no, p.gift_code
FROM gift_payout p
JOIN gift g ON g.code = p.gift_code
JOIN known_class USING (gift_class)
JOIN event e ON e.code = p.event_no AND e.store_id = p.store_id
JOIN snap s ON s.customer_id = p.customer_id AND s.month = CAST(date_trunc('month', p.pay_date) AS DATE)
WHERE p.pay_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31' AND g.gift_class IN (1, 2, 8, 11)

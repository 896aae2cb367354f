WITH receipts AS (
    SELECT DISTINCT sale_date, store_id, till_no, receipt_no, customer_id FROM purchase_line
    WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
), snap AS (
    SELECT DISTINCT customer_id, month, grade_code FROM customer_month
)
SELECT r.customer_id, CASE
        WHEN substr(s.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(s.grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(s.grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(s.grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(s.grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(s.grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(s.grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier,
       d.sale_date, strftime(d.sale_date, '%Y%m') AS month, 'event discount' AS category,
       d.amount AS cost, d.event_name AS note, d.store_id, d.till_no, d.receipt_no, d.line_no
FROM discount_line d
JOIN receipts r ON r.sale_date = d.sale_date AND r.store_id = d.store_id
               AND r.till_no = d.till_no AND r.receipt_no = d.receipt_no
JOIN snap s ON s.customer_id = r.customer_id AND s.month = CAST(date_trunc('month', d.sale_date) AS DATE)
WHERE d.sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'

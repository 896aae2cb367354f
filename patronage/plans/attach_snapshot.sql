WITH snap AS (
    SELECT DISTINCT customer_id, month, grade_code, is_primary, sex, age, home_store_id
    FROM customer_month
)
SELECT p.sale_date, p.store_id, p.till_no, p.receipt_no, p.line_no, p.customer_id, p.amount,
       s.month, s.grade_code AS snap_grade_code, s.is_primary, s.sex AS snap_sex,
       s.age AS snap_age, s.home_store_id
FROM purchase_line p
JOIN snap s ON s.customer_id = p.customer_id
           AND s.month = CAST(date_trunc('month', p.sale_date) AS DATE)

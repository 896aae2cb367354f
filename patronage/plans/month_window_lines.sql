SELECT customer_id, sale_date, sold_at, store_id, till_no, receipt_no, line_no, item_id, channel,
       business_type, amount, grade_code, sex, age, loaded_at
FROM purchase_line
WHERE date_trunc('month', sale_date) BETWEEN DATE '2022-12-01' - INTERVAL 23 MONTH AND DATE '2022-12-01'

SELECT DISTINCT customer_id, month, grade_code, is_primary, sex, age, home_store_id
FROM customer_month

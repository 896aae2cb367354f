SELECT DISTINCT *, CAST(date_trunc('month', sale_date) AS DATE) AS month
FROM purchase_line
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND store_id IS NOT NULL
  AND till_no IS NOT NULL AND receipt_no IS NOT NULL AND line_no IS NOT NULL
  AND item_id IS NOT NULL AND amount IS NOT NULL AND channel IN ('1', '2')

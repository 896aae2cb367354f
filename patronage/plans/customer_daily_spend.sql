WITH dl AS (SELECT DISTINCT * FROM purchase_line)
SELECT customer_id, sale_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT (store_id, till_no, receipt_no)) AS BIGINT) AS receipts,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores, CAST(sum(amount) AS BIGINT) AS amount
FROM dl GROUP BY customer_id, sale_date

WITH dl AS (SELECT DISTINCT * FROM purchase_line)
SELECT CAST(date_trunc('month', p.sale_date) AS DATE) AS month, p.store_id, s.division,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT p.customer_id) AS BIGINT) AS customers,
       CAST(sum(p.amount) AS BIGINT) AS amount
FROM dl p JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
GROUP BY 1, 2, 3

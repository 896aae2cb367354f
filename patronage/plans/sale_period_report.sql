WITH runs AS (
    SELECT DATE '2021-10-01' AS start_date, DATE '2021-10-17' AS end_date, ['0001', '0002', '0005'] AS stores
    UNION ALL
    SELECT DATE '2022-09-30', DATE '2022-10-16', NULL
), lines AS (
    SELECT DISTINCT * FROM purchase_line
), sold AS (
    SELECT r.start_date, r.end_date, l.store_id, l.customer_id, sum(l.amount) AS amount,
           NOT EXISTS (SELECT 1 FROM purchase_line b
                       WHERE b.store_id = l.store_id AND b.customer_id = l.customer_id
                         AND b.sale_date BETWEEN r.start_date - 365 AND r.start_date - 1) AS is_new
    FROM runs r JOIN lines l ON l.sale_date BETWEEN r.start_date AND r.end_date
      AND (r.stores IS NULL OR list_contains(r.stores, l.store_id))
    GROUP BY r.start_date, r.end_date, l.store_id, l.customer_id
)
SELECT start_date, end_date, store_id, count(*) AS customers, count(*) FILTER (WHERE is_new) AS new_customers,
       CAST(sum(amount) AS BIGINT) AS amount, CAST(coalesce(sum(amount) FILTER (WHERE is_new), 0) AS BIGINT) AS new_amount
FROM sold GROUP BY start_date, end_date, store_id

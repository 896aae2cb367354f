WITH bought AS (
    SELECT DISTINCT p.sale_date, p.store_id, p.till_no, p.receipt_no, s.division || '-' || s.team AS category
    FROM purchase_line p JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
    WHERE p.amount > 0
), single AS (
    SELECT category, count(*) AS n FROM bought GROUP BY category
), total AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT sale_date, store_id, till_no, receipt_no FROM bought)
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS receipts
    FROM bought a JOIN bought b USING (sale_date, store_id, till_no, receipt_no)
    WHERE a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, receipts, a.n AS receipts_a, b.n AS receipts_b,
       receipts * total.n / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b, total

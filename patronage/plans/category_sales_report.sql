WITH lines AS (
    SELECT l.*, i.division, i.team, i.section, year(sale_date) = 2022 AS now
    FROM (SELECT DISTINCT * FROM purchase_line WHERE year(sale_date) IN (2021, 2022)) l
    JOIN store_item i ON i.store_id = l.store_id AND i.item_id = l.item_id
), totals AS (
    SELECT store_id, division, team, section,
           count(DISTINCT customer_id) FILTER (WHERE now) AS customers,
           count(DISTINCT (sale_date, store_id, till_no, receipt_no)) FILTER (WHERE now) AS receipts,
           CAST(coalesce(sum(amount) FILTER (WHERE now), 0) AS BIGINT) AS amount,
           CAST(coalesce(sum(amount) FILTER (WHERE NOT now), 0) AS BIGINT) AS amount_before
    FROM lines
    GROUP BY GROUPING SETS (
        (), (division), (division, team), (division, team, section),
        (store_id), (store_id, division), (store_id, division, team), (store_id, division, team, section))
)
SELECT *, CASE WHEN amount_before > 0 THEN amount / amount_before - 1 END AS growth FROM totals

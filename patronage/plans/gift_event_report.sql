WITH events AS (
    SELECT DISTINCT code, store_id, name FROM perk_catalog
    WHERE kind = 'event' AND program = '' AND year = '' AND round = '' AND grade = '' AND class = ''
), gifts AS (
    SELECT DISTINCT code, unit_cost FROM perk_catalog
    WHERE kind = 'gift' AND store_id = '' AND program = '' AND year = '' AND round = '' AND grade = '' AND class = ''
), given AS (
    SELECT p.*, e.name, coalesce(g.unit_cost, 0) AS cost
    FROM gift_payout p JOIN events e ON e.code = p.event_no AND e.store_id = p.store_id
    LEFT JOIN gifts g ON g.code = p.gift_code
), sold AS (
    SELECT k.event_no, k.store_id, sum(l.amount) AS sales
    FROM (SELECT DISTINCT event_no, store_id, customer_id, pay_date FROM given) k
    JOIN (SELECT DISTINCT * FROM purchase_line) l
      ON l.store_id = k.store_id AND l.customer_id = k.customer_id AND l.sale_date = k.pay_date
    GROUP BY ALL
), totals AS (
    SELECT event_no, store_id, any_value(name) AS event_name, min(pay_date) AS first_day, max(pay_date) AS last_day,
           count(DISTINCT customer_id) AS customers, count(*) AS payouts, CAST(sum(cost) AS BIGINT) AS gift_cost
    FROM given GROUP BY event_no, store_id
)
SELECT t.*, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales,
       CASE WHEN s.sales > 0 THEN t.gift_cost / s.sales END AS cost_share
FROM totals t LEFT JOIN sold s ON s.event_no = t.event_no AND s.store_id = t.store_id

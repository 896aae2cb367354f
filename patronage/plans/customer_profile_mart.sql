WITH lines AS (
    SELECT DISTINCT * FROM purchase_line WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
), bought AS (
    SELECT customer_id, max(sale_date) AS last_date, count(DISTINCT sale_date) AS days, sum(amount) AS amount
    FROM lines GROUP BY customer_id
), top AS (
    SELECT customer_id, division,
           row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, division) AS place
    FROM lines JOIN store_item USING (store_id, item_id) GROUP BY customer_id, division
), granted AS (
    SELECT customer_id, sum(coalesce(base, 0) + coalesce(extra, 0)) AS amount FROM allowance_limit
    WHERE program = '880000000010' AND year(start_date) = 2022 GROUP BY customer_id
), used AS (
    SELECT customer_id, sum(amount) AS amount FROM (
        SELECT customer_id, program, reason, use_date, coalesce(allowance, 0) AS amount FROM allowance_use
        UNION ALL
        SELECT customer_id, program, reason, use_date, -coalesce(allowance, 0) FROM allowance_cancel)
    WHERE program = '880000000010' AND reason = '00' AND year(use_date) = 2022 GROUP BY customer_id
), contacted AS (
    SELECT customer_id, count(DISTINCT campaign_id) AS campaigns FROM campaign_target
    WHERE arm = 'T' AND sent AND year(detected_at) = 2022 GROUP BY customer_id
), current AS (
    SELECT DISTINCT customer_id, home_store_id,
           CASE WHEN left(grade_code, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
                WHEN left(grade_code, 4) = '1221' THEN 'MVG_L' WHEN left(grade_code, 4) = '1222' THEN 'MVG_P'
                WHEN left(grade_code, 4) = '1223' THEN 'MVG_C' WHEN left(grade_code, 4) = '1224' THEN 'MVG_A'
                WHEN left(grade_code, 4) = '1551' THEN 'VIP+' WHEN left(grade_code, 4) = '1552' THEN 'VIP'
                ELSE 'NON_EXCLL' END AS tier
    FROM customer_month WHERE month = DATE '2022-12-01'
)
SELECT c.customer_id, c.home_store_id, c.tier, b.last_date, coalesce(b.days, 0) AS days,
       CAST(coalesce(b.amount, 0) AS BIGINT) AS amount, t.division AS top_division,
       CAST(g.amount - coalesce(u.amount, 0) AS BIGINT) AS allowance_left, coalesce(k.campaigns, 0) AS campaigns
FROM current c
LEFT JOIN bought b USING (customer_id)
LEFT JOIN top t ON t.customer_id = c.customer_id AND t.place = 1
LEFT JOIN granted g ON g.customer_id = c.customer_id
LEFT JOIN used u ON u.customer_id = c.customer_id
LEFT JOIN contacted k ON k.customer_id = c.customer_id

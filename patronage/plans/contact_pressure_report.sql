WITH messages AS (
    SELECT DISTINCT *, CAST(detected_at AS DATE) AS day FROM campaign_target
    WHERE arm = 'T' AND sent AND store_id <> '0000'
), contacts AS (
    SELECT DISTINCT customer_id, day FROM messages
), numbered AS (
    SELECT c.customer_id, c.day, CAST(count(b.day) AS INTEGER) AS messages_before
    FROM contacts c LEFT JOIN contacts b ON b.customer_id = c.customer_id AND b.day BETWEEN c.day - 30 AND c.day - 1
    GROUP BY c.customer_id, c.day
), bought AS (
    SELECT customer_id, CAST(sold_at AS DATE) AS day, sum(amount) AS amount FROM campaign_response r
    WHERE amount > 0 AND EXISTS (
        SELECT 1 FROM messages m WHERE m.campaign_id = r.campaign_id AND m.group_id = r.group_id AND m.arm = r.arm
          AND m.customer_id = r.customer_id AND m.store_id = r.store_id AND m.day = CAST(r.sold_at AS DATE)
          AND m.detected_at < r.sold_at)
    GROUP BY ALL
)
SELECT n.messages_before, count(*) AS contacts, count(b.amount) AS buyers, count(b.amount) / count(*) AS buyer_rate,
       CAST(coalesce(sum(b.amount), 0) AS BIGINT) AS amount
FROM numbered n LEFT JOIN bought b ON b.customer_id = n.customer_id AND b.day = n.day
GROUP BY n.messages_before

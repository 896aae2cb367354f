WITH dets AS (
    SELECT *, CAST(detected_at AS DATE) AS day FROM campaign_target
    WHERE arm IN ('T', 'C') AND store_id <> '0000'
      AND CAST(detected_at AS DATE) BETWEEN DATE '2022-06-01' AND DATE '2022-07-31'
), first AS (
    SELECT campaign_id, group_id, arm, customer_id, store_id, day, min(detected_at) AS detected_at
    FROM dets WHERE arm = 'C' OR coalesce(sent, false)
    GROUP BY ALL
), credited AS (
    SELECT r.campaign_id, r.group_id, r.arm, r.customer_id, r.store_id, f.day, f.detected_at,
           r.sold_at, r.amount
    FROM campaign_response r
    JOIN first f ON f.campaign_id = r.campaign_id AND f.group_id = r.group_id AND f.arm = r.arm
               AND f.customer_id = r.customer_id AND f.store_id = r.store_id
               AND f.day = CAST(r.sold_at AS DATE)
    WHERE r.amount > 0 AND r.sold_at > f.detected_at
)
SELECT * FROM credited

WITH dets AS (
    SELECT *, CAST(detected_at AS DATE) AS day FROM campaign_target
    WHERE arm IN ('T', 'C') AND store_id <> '0000'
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
), seen AS (
    SELECT DISTINCT campaign_id, group_id, arm, customer_id FROM dets
), buyers AS (
    SELECT DISTINCT campaign_id, group_id, arm, customer_id FROM credited
), counts AS (
    SELECT s.campaign_id, s.group_id,
           count(*) FILTER (WHERE s.arm = 'T') AS treated,
           count(b.customer_id) FILTER (WHERE s.arm = 'T') AS treated_buyers,
           count(*) FILTER (WHERE s.arm = 'C') AS controls,
           count(b.customer_id) FILTER (WHERE s.arm = 'C') AS control_buyers
    FROM seen s LEFT JOIN buyers b
      ON b.campaign_id = s.campaign_id AND b.group_id = s.group_id AND b.arm = s.arm
     AND b.customer_id = s.customer_id
    GROUP BY s.campaign_id, s.group_id
)
SELECT campaign_id, group_id, CAST(treated AS BIGINT) AS treated,
       CAST(treated_buyers AS BIGINT) AS treated_buyers,
       CASE WHEN treated > 0 THEN treated_buyers / treated END AS treated_rate,
       CAST(controls AS BIGINT) AS controls, CAST(control_buyers AS BIGINT) AS control_buyers,
       CASE WHEN controls > 0 THEN control_buyers / controls END AS control_rate,
       CASE WHEN treated > 0 THEN treated_buyers / treated END
         - CASE WHEN controls > 0 THEN control_buyers / controls END AS lift
FROM counts

SELECT t.campaign_id, t.group_id, t.arm, t.customer_id, t.store_id, t.detected_at, t.sent,
       r.sold_at, r.amount
FROM campaign_target t
LEFT JOIN campaign_response r
  ON r.campaign_id = t.campaign_id AND r.group_id = t.group_id AND r.arm = t.arm
 AND r.customer_id = t.customer_id AND r.store_id = t.store_id
WHERE t.arm IN ('T', 'C') AND t.month IN ('202206', '202207')

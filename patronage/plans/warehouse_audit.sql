SELECT 'repeated_line' AS check_name, (SELECT count(*) FROM purchase_line) AS row_count,
       (SELECT count(*) FROM purchase_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_line)) AS failing
UNION ALL
SELECT 'line_without_snapshot', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM customer_month m
    WHERE m.customer_id = l.customer_id AND m.month = date_trunc('month', l.sale_date)))
FROM purchase_line l
UNION ALL
SELECT 'line_without_item', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM store_item i WHERE i.store_id = l.store_id AND i.item_id = l.item_id))
FROM purchase_line l
UNION ALL
SELECT 'discount_without_receipt', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM purchase_line l WHERE l.sale_date = d.sale_date AND l.store_id = d.store_id
      AND l.till_no = d.till_no AND l.receipt_no = d.receipt_no))
FROM discount_line d
UNION ALL
SELECT 'cancel_without_use', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM allowance_use u WHERE u.customer_id = c.customer_id AND u.program = c.program
      AND u.store_id = c.store_id AND u.till_no = c.till_no AND u.receipt_no = c.receipt_no
      AND u.use_date <= c.use_date))
FROM allowance_cancel c
UNION ALL
SELECT 'response_without_target', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM campaign_target t WHERE t.campaign_id = r.campaign_id AND t.group_id = r.group_id
      AND t.arm = r.arm AND t.customer_id = r.customer_id AND t.store_id = r.store_id))
FROM campaign_response r
UNION ALL
SELECT 'payout_without_event', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM perk_catalog e WHERE e.kind = 'event' AND e.code = p.event_no AND e.store_id = p.store_id
      AND e.program = '' AND e.year = '' AND e.round = '' AND e.grade = '' AND e.class = ''))
FROM gift_payout p

SELECT p.customer_id, p.sale_date, p.store_id, p.item_id, p.amount, s.division, s.team, s.section
FROM purchase_line p
JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
WHERE substr(p.grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223',
                                     '1224', '1551', '1552')
  AND ((s.division = '16' AND s.team = '13' AND s.section = 'B')
    OR (s.division = '16' AND s.team = '14' AND s.section = 'A'))

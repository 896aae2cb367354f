SELECT customer_id, start_date, grade_code,
       CASE grade_code
        WHEN '19' THEN 'AVE-BLACK'
        WHEN '21' THEN 'AVE-EMERALD'
        WHEN '2A' THEN 'AVE-PURPLE1'
        WHEN '22' THEN 'AVE-PURPLE2'
        WHEN '2B' THEN 'AVE-PURPLE3'
        WHEN '23' THEN 'AVE-PURPLE4'
        WHEN '24' THEN 'AVE-ORANGE'
        WHEN '25' THEN 'AVE-ORANGE'
        WHEN '26' THEN 'AVE-ORANGE'
        WHEN '5A' THEN 'AVE-GREEN1'
        WHEN '51' THEN 'AVE-GREEN2'
        WHEN '52' THEN 'AVE-GREEN3'
        WHEN '53' THEN 'PRE-GREEN'
        ELSE 'Customer' END AS grade_label
FROM allowance_limit

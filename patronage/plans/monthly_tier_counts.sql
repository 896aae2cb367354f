SELECT month, CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT customer_id) FILTER (WHERE is_primary) AS BIGINT) AS primary_customers
FROM customer_month GROUP BY ALL

WITH snap AS (SELECT DISTINCT customer_id, month, grade_code FROM customer_month)
SELECT customer_id, month, grade_code,
       CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier,
       CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN '1.AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN '2.MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN '3.MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN '4.MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN '5.MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN '6.VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN '7.VIP'
        ELSE '8.NON_EXCLL' END AS ranked_tier,
       coalesce(substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222',
                                             '1223', '1224', '1551', '1552'), false) AS is_premium
FROM snap

SELECT DISTINCT customer_id,
       CASE WHEN month = DATE '2022-11-01' THEN 'current' ELSE 'compared' END AS period,
       CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN 'AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN 'MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN 'MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN 'MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN 'MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN 'VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN 'VIP'
        ELSE 'NON_EXCLL' END AS tier
FROM customer_month
WHERE month IN (DATE '2022-11-01', DATE '2021-10-01') AND is_primary AND substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223', '1224', '1551', '1552')

WITH per AS (
    SELECT customer_id,
           min(CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN '1.AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN '2.MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN '3.MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN '4.MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN '5.MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN '6.VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN '7.VIP'
        ELSE '8.NON_EXCLL' END) FILTER (WHERE month = DATE '2021-12-01') AS b,
           min(CASE
        WHEN substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119') THEN '1.AVE'
        WHEN substr(grade_code, 1, 4) = '1221' THEN '2.MVG_L'
        WHEN substr(grade_code, 1, 4) = '1222' THEN '3.MVG_P'
        WHEN substr(grade_code, 1, 4) = '1223' THEN '4.MVG_C'
        WHEN substr(grade_code, 1, 4) = '1224' THEN '5.MVG_A'
        WHEN substr(grade_code, 1, 4) = '1551' THEN '6.VIP+'
        WHEN substr(grade_code, 1, 4) = '1552' THEN '7.VIP'
        ELSE '8.NON_EXCLL' END) FILTER (WHERE month = DATE '2022-01-01') AS a
    FROM customer_month WHERE month IN (DATE '2021-12-01', DATE '2022-01-01')
    GROUP BY customer_id
)
SELECT coalesce(b, '8.NON_EXCLL') AS tier_before, coalesce(a, '8.NON_EXCLL') AS tier_after,
       CAST(count(*) AS BIGINT) AS customers
FROM per GROUP BY 1, 2

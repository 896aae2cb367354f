WITH entered AS (
    SELECT p.customer_id
    FROM purchase_line p
    SEMI JOIN store_item s ON s.store_id = p.store_id AND s.item_id = p.item_id
        AND (s.division, s.team, s.section) IN (('16', '13', 'B'), ('16', '14', 'A'))
    SEMI JOIN customer_month c ON c.customer_id = p.customer_id
        AND c.month = CAST(date_trunc('month', p.sale_date) AS DATE)
    WHERE p.sale_date BETWEEN DATE '2020-12-01' AND DATE '2022-11-30'
      AND regexp_matches(p.grade_code, '^(111[1239]|122[1-4]|155[12])')
    GROUP BY p.customer_id
    HAVING min(p.sale_date) BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
), snapshots AS (
    SELECT customer_id, month, sex,
           CASE WHEN regexp_matches(grade_code, '^111[1239]') THEN '1.AVE'
                ELSE coalesce(map {'1221': '2.MVG_L', '1222': '3.MVG_P', '1223': '4.MVG_C', '1224': '5.MVG_A',
                                   '1551': '6.VIP+', '1552': '7.VIP'}[substr(grade_code, 1, 4)], '8.NON_EXCLL')
           END AS tier,
           CASE WHEN regexp_full_match(age, '0*[0-9]|0*1[0-9]') THEN '10s'
                WHEN regexp_full_match(age, '0*[2-9][0-9]') THEN left(right(age, 2), 1) || '0s'
                ELSE '99s' END AS age_band
    FROM customer_month SEMI JOIN entered USING (customer_id)
), members AS (
    SELECT customer_id, max(sex) AS sex, max(age_band) AS age_band,
           coalesce(min(tier) FILTER (month = DATE '2021-12-01'), '8.NON_EXCLL') AS tier_before,
           coalesce(min(tier) FILTER (month = DATE '2022-01-01'), '8.NON_EXCLL') AS tier_after
    FROM snapshots GROUP BY customer_id
)
SELECT customer_id, tier_before, tier_after,
       CAST('8.NON_EXCLL' NOT IN (tier_before, tier_after) AS INTEGER) AS premium_both, sex, age_band
FROM members

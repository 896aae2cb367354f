SELECT sex, CASE WHEN sex IS NULL OR sex IN ('#', '~') THEN '99' ELSE sex END AS sex_clean,
       CAST(count(*) AS BIGINT) AS lines
FROM purchase_line GROUP BY sex

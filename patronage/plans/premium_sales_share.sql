WITH dl AS (SELECT DISTINCT * FROM purchase_line), agg AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(amount) AS amount,
           coalesce(sum(amount) FILTER (WHERE substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223', '1224', '1551', '1552')), 0) AS premium_amount,
           count(DISTINCT customer_id) FILTER (WHERE substr(grade_code, 1, 4) IN ('1111', '1112', '1113', '1119', '1221', '1222', '1223', '1224', '1551', '1552')) AS premium_customers
    FROM dl GROUP BY 1
)
SELECT month, CAST(amount AS BIGINT) AS amount, CAST(premium_amount AS BIGINT) AS premium_amount,
       CASE WHEN amount <> 0 THEN premium_amount / amount END AS premium_share,
       CAST(premium_customers AS BIGINT) AS premium_customers
FROM agg

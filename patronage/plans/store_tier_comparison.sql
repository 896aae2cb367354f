WITH lines AS (
    SELECT DISTINCT customer_id, sale_date, store_id, till_no, receipt_no, line_no, amount
    FROM purchase_line
    WHERE business_type = '01' AND channel = '1'
      AND sale_date BETWEEN DATE '2020-10-01' AND DATE '2022-11-30'
), days AS (
    SELECT l.customer_id, l.sale_date, sum(l.amount) AS amount
    FROM lines l
    WHERE EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = l.customer_id
                    AND c.month = CAST(date_trunc('month', l.sale_date) AS DATE))
    GROUP BY l.customer_id, l.sale_date
), stats AS (
    SELECT customer_id,
           CAST(coalesce(sum(amount) FILTER (WHERE sale_date BETWEEN DATE '2021-11-01' AND DATE '2022-11-30'), 0) AS BIGINT) AS amount_current,
           CAST(coalesce(sum(amount) FILTER (WHERE sale_date BETWEEN DATE '2020-10-01' AND DATE '2021-10-31'), 0) AS BIGINT) AS amount_compared,
           CAST(count(*) FILTER (WHERE sale_date BETWEEN DATE '2021-11-01' AND DATE '2022-11-30') AS BIGINT) AS days_current,
           CAST(count(*) FILTER (WHERE sale_date BETWEEN DATE '2020-10-01' AND DATE '2021-10-31') AS BIGINT) AS days_compared,
           max(sale_date) FILTER (WHERE sale_date BETWEEN DATE '2021-11-01' AND DATE '2022-11-30')
             - min(sale_date) FILTER (WHERE sale_date BETWEEN DATE '2021-11-01' AND DATE '2022-11-30') AS span_current,
           max(sale_date) FILTER (WHERE sale_date BETWEEN DATE '2020-10-01' AND DATE '2021-10-31')
             - min(sale_date) FILTER (WHERE sale_date BETWEEN DATE '2020-10-01' AND DATE '2021-10-31') AS span_compared
    FROM days GROUP BY customer_id
), cycles AS (
    SELECT *,
           CASE WHEN days_current >= 3 THEN (2 * span_current * 100 + (days_current - 1)) // (2 * (days_current - 1)) ELSE 0 END AS cents_current,
           CASE WHEN days_compared >= 3 THEN (2 * span_compared * 100 + (days_compared - 1)) // (2 * (days_compared - 1)) ELSE 0 END AS cents_compared
    FROM stats
), population AS (
    SELECT DISTINCT customer_id, home_store_id,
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
), measured AS (
    SELECT p.home_store_id, p.tier, p.period, p.customer_id, c.customer_id IS NOT NULL AS active,
           CASE WHEN p.period = 'current' THEN c.amount_current ELSE c.amount_compared END AS amount,
           CASE WHEN p.period = 'current' THEN c.days_current ELSE c.days_compared END AS days,
           CASE WHEN p.period = 'current' THEN c.cents_current ELSE c.cents_compared END AS cents
    FROM population p LEFT JOIN cycles c ON c.customer_id = p.customer_id
), agg AS (
    SELECT home_store_id, tier, period, count(*) AS customers, count(*) FILTER (WHERE amount > 0) AS buyers,
           coalesce(sum(amount), 0) AS amount,
           sum(cents) FILTER (WHERE active) AS cents, sum(days) FILTER (WHERE active) AS days,
           count(*) FILTER (WHERE active) AS active
    FROM measured GROUP BY home_store_id, tier, period
)
SELECT home_store_id, tier, period, CAST(customers AS BIGINT) AS customers, CAST(buyers AS BIGINT) AS buyers,
       ((2 * buyers * 100 * 100 + customers) // (2 * customers)) / 100.0 AS buyer_pct,
       CAST(amount AS BIGINT) AS amount,
       CAST(CASE WHEN buyers = 0 THEN NULL
                 ELSE sign(amount) * ((((2 * abs(amount) * 100 + buyers) // (2 * buyers))) // 100) END AS BIGINT)
         AS amount_per_buyer,
       cents / (active * 100.0) AS mean_cycle,
       days / CAST(active AS DOUBLE) AS mean_days
FROM agg

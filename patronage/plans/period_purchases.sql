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
)
SELECT customer_id, amount_current, amount_compared, days_current, days_compared FROM stats

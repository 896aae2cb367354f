WITH dl AS (SELECT DISTINCT * FROM purchase_line)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - sale_date > 1) AS BIGINT) AS late_lines,
       CAST(max(CAST(loaded_at AS DATE) - sale_date) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) >= CAST(date_trunc('month', sale_date) AS DATE) + INTERVAL 1 MONTH) AS BIGINT) AS after_month_close
FROM dl GROUP BY 1

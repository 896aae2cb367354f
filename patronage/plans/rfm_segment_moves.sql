WITH dates AS (
    SELECT CAST(last_day(m) AS DATE) AS report_date, CAST(last_day(m - INTERVAL 1 MONTH) AS DATE) AS before_date
    FROM (SELECT CAST(unnest(generate_series(DATE '2020-12-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)
), days AS (
    SELECT DISTINCT store_id, customer_id, sale_date FROM purchase_line l
    WHERE channel = '1' AND EXISTS (SELECT 1 FROM customer_month m WHERE m.customer_id = l.customer_id
                                    AND m.month = date_trunc('month', l.sale_date))
), base AS (
    SELECT report_date, store_id, customer_id, min(report_date - sale_date) AS r, count(*) AS f
    FROM days JOIN dates ON sale_date BETWEEN CAST(report_date - INTERVAL 3 MONTH AS DATE) AND report_date
    GROUP BY report_date, store_id, customer_id
), scored AS (
    SELECT report_date, store_id, customer_id,
           CASE WHEN r <= 24 THEN 4 WHEN r <= 47 THEN 3 WHEN r <= 68 THEN 2 ELSE 1 END AS rec,
           CASE WHEN f >= 56 THEN 4 WHEN f >= 37 THEN 3 WHEN f >= 19 THEN 2 ELSE 1 END AS fre
    FROM base
), held AS (
    SELECT report_date, store_id, customer_id,
           CASE WHEN (rec, fre) IN ((4, 4), (4, 3), (3, 4)) THEN 'best' WHEN (rec, fre) IN ((4, 1), (4, 2)) THEN 'new'
                WHEN (rec, fre) IN ((3, 1), (3, 2)) THEN 'at_risk' ELSE 'regular' END AS segment
    FROM scored
), after AS (
    SELECT d.report_date, h.store_id, h.customer_id, h.segment FROM held h JOIN dates d ON d.before_date = h.report_date
)
SELECT coalesce(h.report_date, a.report_date) AS report_date, coalesce(h.store_id, a.store_id) AS store_id,
       coalesce(a.segment, 'absent') AS from_segment, coalesce(h.segment, 'absent') AS to_segment, count(*) AS customers
FROM held h
FULL JOIN after a ON a.report_date = h.report_date AND a.store_id = h.store_id AND a.customer_id = h.customer_id
WHERE coalesce(h.report_date, a.report_date) >= DATE '2021-01-31'
GROUP BY ALL

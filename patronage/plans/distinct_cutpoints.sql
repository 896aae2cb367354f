WITH lines AS (
    SELECT DISTINCT customer_id, sale_date, store_id, till_no, receipt_no, line_no, amount
    FROM purchase_line
    WHERE store_id = '0001' AND channel = '1'
      AND sale_date BETWEEN DATE '2022-09-30' AND DATE '2022-12-31'
), base AS (
    SELECT l.customer_id, max(l.sale_date) AS last_date,
           CAST(DATE '2022-12-31' - max(l.sale_date) AS INTEGER) AS r,
           CAST(count(DISTINCT l.sale_date) AS BIGINT) AS f,
           CAST(sum(l.amount) AS BIGINT) AS m
    FROM lines l
    WHERE EXISTS (SELECT 1 FROM customer_month c
                  WHERE c.customer_id = l.customer_id
                    AND c.month = CAST(date_trunc('month', l.sale_date) AS DATE))
    GROUP BY l.customer_id
), rv AS (
    SELECT v, row_number() OVER (ORDER BY v) AS k, count(*) OVER () AS n
    FROM (SELECT DISTINCT r AS v FROM base)
), fv AS (
    SELECT v, row_number() OVER (ORDER BY v DESC) AS k, count(*) OVER () AS n
    FROM (SELECT DISTINCT f AS v FROM base)
), pct AS (SELECT * FROM (VALUES (1), (25), (51), (75), (100)) t(p))
SELECT 'r' AS measure, CAST(p AS INTEGER) AS percent, CAST(k AS BIGINT) AS rank, CAST(v AS BIGINT) AS value
FROM rv JOIN pct ON rv.k = greatest(1, floor((2 * p * n + 100) / 200))
UNION ALL
SELECT 'f', CAST(p AS INTEGER), CAST(k AS BIGINT), CAST(v AS BIGINT)
FROM fv JOIN pct ON fv.k = greatest(1, floor((2 * p * n + 100) / 200))

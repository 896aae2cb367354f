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
), scores AS (
    SELECT customer_id, r, f, m,
           CASE WHEN r >= 0 AND r <= 24 THEN 4 WHEN r > 24 AND r <= 47 THEN 3
                WHEN r > 47 AND r <= 68 THEN 2 ELSE 1 END AS recency,
           CASE WHEN f >= 56 THEN 4 WHEN f >= 37 THEN 3 WHEN f >= 19 THEN 2 ELSE 1 END AS frequency,
           CASE WHEN m >= 475240 THEN 4 WHEN m >= 139000 THEN 3 WHEN m >= 38200 THEN 2 ELSE 1 END AS monetary
    FROM base
), coded AS (
    SELECT *, CAST(recency AS VARCHAR) || CAST(frequency AS VARCHAR) || CAST(monetary AS VARCHAR) AS rfm_code,
           CAST(recency + frequency + monetary AS INTEGER) AS rfm_score
    FROM scores
)
SELECT customer_id, rfm_code, rfm_score FROM coded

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
), mt AS (
    SELECT tile, max(m) AS top FROM (SELECT m, ntile(4) OVER (ORDER BY m DESC) AS tile FROM base)
    GROUP BY tile
), th AS (
    SELECT (SELECT v FROM rv WHERE k = greatest(1, floor((2 * 25 * n + 100) / 200))) AS r25,
           (SELECT v FROM rv WHERE k = greatest(1, floor((2 * 51 * n + 100) / 200))) AS r51,
           (SELECT v FROM rv WHERE k = greatest(1, floor((2 * 75 * n + 100) / 200))) AS r75,
           (SELECT v FROM fv WHERE k = greatest(1, floor((2 * 25 * n + 100) / 200))) AS f25,
           (SELECT v FROM fv WHERE k = greatest(1, floor((2 * 51 * n + 100) / 200))) AS f51,
           (SELECT v FROM fv WHERE k = greatest(1, floor((2 * 75 * n + 100) / 200))) AS f75,
           (SELECT top FROM mt WHERE tile = 2) AS m2,
           (SELECT top FROM mt WHERE tile = 3) AS m3,
           (SELECT top FROM mt WHERE tile = 4) AS m4
), auto AS (
    SELECT b.customer_id, b.r, b.f, b.m,
           CASE WHEN b.r <= th.r25 THEN 4 WHEN b.r <= th.r51 THEN 3 WHEN b.r <= th.r75 THEN 2 ELSE 1 END AS recency,
           CASE WHEN b.f >= th.f25 THEN 4 WHEN b.f >= th.f51 THEN 3 WHEN b.f >= th.f75 THEN 2 ELSE 1 END AS frequency,
           CASE WHEN b.m >= th.m2 THEN 4 WHEN b.m >= th.m3 THEN 3 WHEN b.m >= th.m4 THEN 2 ELSE 1 END AS monetary
    FROM base b, th
), coded AS (
    SELECT *, CAST(recency AS VARCHAR) || CAST(frequency AS VARCHAR) || CAST(monetary AS VARCHAR) AS rfm_code,
           CAST(recency + frequency + monetary AS INTEGER) AS rfm_score
    FROM auto
)
SELECT customer_id, CAST(recency AS INTEGER) AS recency, CAST(frequency AS INTEGER) AS frequency,
       CAST(monetary AS INTEGER) AS monetary, rfm_code, rfm_score
FROM coded

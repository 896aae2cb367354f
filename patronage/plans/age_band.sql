WITH snap AS (SELECT DISTINCT customer_id, month, age FROM customer_month)
SELECT customer_id, month, age, CASE
        WHEN NOT coalesce(regexp_full_match(age, '[0-9]+'), false) THEN '99s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 20 THEN '10s'
        WHEN TRY_CAST(age AS DECIMAL(38, 0)) < 100
            THEN CAST(CAST(floor(TRY_CAST(age AS DECIMAL(38, 0)) / 10) AS INTEGER) AS VARCHAR) || '0s'
        ELSE '99s' END AS age_band FROM snap

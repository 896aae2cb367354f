WITH ledger AS (
    SELECT customer_id, use_date, store_id, till_no, receipt_no, 'use' AS kind,
           CAST(coalesce(allowance, 0) AS BIGINT) AS allowance, CAST(coalesce(gross, 0) AS BIGINT) AS gross,
           CAST(coalesce(eligible, 0) AS BIGINT) AS eligible, CAST(coalesce(discount, 0) AS BIGINT) AS discount,
           CAST(coalesce(net, 0) AS BIGINT) AS net
    FROM allowance_use
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
    UNION ALL
    SELECT customer_id, use_date, store_id, till_no, receipt_no, 'cancel',
           CAST(-coalesce(allowance, 0) AS BIGINT), CAST(coalesce(gross, 0) AS BIGINT),
           CAST(coalesce(eligible, 0) AS BIGINT), CAST(coalesce(discount, 0) AS BIGINT),
           CAST(coalesce(net, 0) AS BIGINT)
    FROM allowance_cancel
    WHERE program = '880000000010' AND reason = '00' AND use_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
)
SELECT * FROM ledger

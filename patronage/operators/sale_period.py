"""A report on one sale, offered in SQL as a table function of dates and stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from patronage.sources.catalog import quoted

SALE_PERIOD = """
CREATE OR REPLACE TEMPORARY FUNCTION sale_period(first_day DATE, last_day DATE, stores ARRAY<STRING> DEFAULT NULL)
RETURNS TABLE (start_date DATE, end_date DATE, store_id STRING, customers BIGINT, new_customers BIGINT, amount BIGINT,
               new_amount BIGINT)
COMMENT 'Customers and sales of a period per store; new customers bought nothing there in the 365 days before it'
RETURN
SELECT first_day, last_day, sold.*
FROM (
    SELECT store_id, count(*), count_if(earlier = 0), sum(spent), coalesce(sum(spent) FILTER (WHERE earlier = 0), 0)
    FROM (
        SELECT store_id, customer_id, count_if(before) AS earlier, count_if(NOT before) AS now, sum(amount) AS spent
        FROM (
            SELECT store_id, customer_id, false AS before, amount
            FROM (SELECT DISTINCT sale_date, store_id, till_no, receipt_no, line_no, customer_id, amount FROM {lines}
                  WHERE sale_date BETWEEN first_day AND last_day AND (stores IS NULL OR array_contains(stores, store_id)))
            UNION ALL
            SELECT DISTINCT store_id, customer_id, true, NULL FROM {lines}
            WHERE sale_date BETWEEN date_sub(first_day, 365) AND date_sub(first_day, 1)
              AND (stores IS NULL OR array_contains(stores, store_id))
        )
        GROUP BY store_id, customer_id
    )
    WHERE now > 0
    GROUP BY store_id
) sold
"""


def offer_sale_period(spark: SparkSession, database: str) -> None:
    """Define ``sale_period(first_day, last_day, stores)`` in the session, over ``purchase_line`` of a database.

    Without ``stores`` it covers all. Its dates become filters of the scan.
    """
    spark.sql(SALE_PERIOD.format(lines=quoted(database, "purchase_line")))

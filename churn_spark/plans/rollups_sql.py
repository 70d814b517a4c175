"""DuckDB reference queries for the rollup jobs."""

from churn_spark.plans import inputs_sql as sql

TX_SUMMARY_BUILD = sql.build_query(sql.ORDER_SUMMARY, "SELECT * FROM order_summary")

TX_WEEKLY_BUILD = sql.build_query(sql.ORDER_WEEKS, "SELECT * FROM order_weeks")

TX_SUMMARY_MERGE = sql.build_query(
    sql.MERGED_SUMMARY, "SELECT * EXCLUDE (new_orders) FROM merged_summary"
)

TX_WEEKLY_MERGE = sql.build_query(
    sql.ORDER_WEEKS,
    """SELECT company_id, customer_id, week_end_date, sum(order_count)::BIGINT AS order_count,
              sum(order_total)::DECIMAL(18,2) AS order_total, sum(discount_total)::DECIMAL(18,2) AS discount_total,
              sum(loyalty_earned)::BIGINT AS loyalty_earned,
              CASE WHEN count(DISTINCT alone) = 2 THEN 'updated' ELSE min(alone) END AS action
       FROM (SELECT *, 'unchanged' AS alone FROM customer_tx_weekly WHERE week_end_date IS NOT NULL
             UNION ALL BY NAME SELECT *, 'inserted' AS alone FROM order_weeks)
       GROUP BY company_id, customer_id, week_end_date""",
)

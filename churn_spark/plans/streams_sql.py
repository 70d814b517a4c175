"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from churn_spark.plans import inputs_sql as sql
from churn_spark.plans.rollups_sql import TX_WEEKLY_BUILD

_SCORED_REQUESTS = (
    f"{sql.REQUESTS}, {sql.scores_cte('scored', 'requests', 'lifetime_forest')}"
)

STREAM_SCORE = sql.build_query(
    _SCORED_REQUESTS,
    "SELECT request_id, received_at, churn_probability, churn_prediction FROM scored WHERE score IS NOT NULL",
)

STREAM_MODEL_ROLLOVER = sql.build_query(
    sql.REQUESTS,
    sql.scores_cte("scored", "requests", "lifetime%"),
    """SELECT request_id, model_name, score AS churn_probability, (score > 0.5)::INT AS churn_prediction FROM scored
       WHERE score IS NOT NULL AND model_name
             = CASE WHEN received_at < TIMESTAMP '2025-08-17' THEN 'lifetime_linear' ELSE 'lifetime_forest' END""",
)

STREAM_SCORE_UPLOADS = sql.build_query(
    sql.UPLOADS,
    sql.scores_cte("scored", "accepted_records", "lifetime_forest"),
    """SELECT upload_id, status = 'ok' AS accepted, CASE WHEN accepted THEN count(point_no) END AS n_records,
              CASE WHEN accepted THEN count(score) END AS n_scored,
              CASE WHEN accepted THEN count(*) FILTER (churn_prediction = 1) END AS n_flagged
       FROM ledger LEFT JOIN scored USING (upload_id) GROUP BY upload_id, status""",
)

STREAM_REQUEST_MONITOR = sql.build_query(
    _SCORED_REQUESTS,
    """SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
              sum(n_rows - 1)::BIGINT AS n_copies,
              count(*) - count(score) AS n_invalid, count(*) FILTER (churn_prediction = 1) AS n_flagged,
              avg(churn_probability) AS mean_probability
       FROM scored GROUP BY ALL""",
)

STREAM_WEEKLY_UPSERT = TX_WEEKLY_BUILD

STREAM_AT_RISK = sql.build_query(
    sql.ORDERS,
    f"""counted AS (
        SELECT company_id, customer_id, order_count, order_total, discount_total, loyalty_earned
        FROM customer_tx_weekly WHERE {sql.IN_WINDOW}
        UNION ALL SELECT company_id, customer_id, 1, amount, discount, points
        FROM single_orders WHERE tx_ts >= TIMESTAMP '2025-05-26')""",
    sql.window_sums_cte("weekly", "true", "counted"),
    sql.scores_cte("scored", "weekly", "weekly_forest"),
    f"SELECT company_id, customer_id, {sql.WEEKLY_COLUMNS}, churn_probability FROM scored WHERE churn_prediction = 1",
)

STREAM_LIFETIME_RISK = sql.build_query(
    sql.ORDER_SUMMARY,
    sql.lifetime_features_cte("lifetime", "order_summary"),
    sql.scores_cte("scored", "lifetime", "lifetime_forest"),
    """SELECT company_id, customer_id, earliest_tx_date, latest_tx_date, order_count, order_total,
              churn_probability, churn_prediction
       FROM scored""",
)

STREAM_LAPSE_ALERTS = sql.build_query(
    sql.ORDER_TIMES,
    f"""SELECT company_id, customer_id, tx_ts AS last_order_at, tx_ts + INTERVAL 91 DAY AS lapsed_at,
               next_ts AS returned_at
        FROM order_times WHERE lapsed_at <= coalesce(next_ts, {sql.AS_OF})""",
)

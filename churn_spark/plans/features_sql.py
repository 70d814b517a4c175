"""DuckDB reference queries for the feature jobs."""

from churn_spark.plans import inputs_sql as sql

LIFETIME_FEATURES = sql.build_query(
    sql.LIFETIME,
    f"SELECT company_id, customer_id, {sql.LIFETIME_COLUMNS}, churned FROM lifetime",
)

WEEKLY_FEATURES = sql.build_query(
    sql.WEEKLY,
    f"SELECT company_id, customer_id, {sql.WEEKLY_COLUMNS}, churned FROM weekly ORDER BY 1, 2",
)

CHURN_RATE = sql.build_query(
    sql.LIFETIME,
    sql.WEEKLY,
    f"""SELECT family, company_id, count(*) AS n_rows, sum(churned)::BIGINT AS n_churned,
               count(*) FILTER (is_complete) AS n_complete, avg(churned) AS churn_rate,
               sum(sum(churned)) OVER (PARTITION BY family) / sum(count(*)) OVER (PARTITION BY family)
                   AS overall_churn_rate
        FROM (SELECT 'lifetime' AS family, company_id, churned, {sql.all_finite(sql.LIFETIME_FEATURE_NAMES)} AS is_complete
              FROM lifetime
              UNION ALL SELECT 'weekly', company_id, churned, {sql.all_finite(sql.WEEKLY_FEATURE_NAMES)} FROM weekly)
        GROUP BY family, company_id""",
)

SCALER_FIT = sql.build_query(
    sql.COMPLETE_LIFETIME,
    sql.COMPLETE_WEEKLY,
    " UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, '{family}' AS family, count(*) AS n_rows, avg({feature}) AS mean,
                   CASE WHEN count(DISTINCT {feature}) = 1 THEN 1 ELSE stddev_pop({feature}) END AS scale
            FROM complete_{family}"""
        for family, features in (
            ("lifetime", sql.LIFETIME_FEATURE_NAMES),
            ("weekly", sql.WEEKLY_FEATURE_NAMES),
        )
        for feature in features
    ),
)

WEEKLY_FEATURE_HISTORY = sql.build_query(sql.WEEKLY_HISTORY, "SELECT * FROM history")

LIFETIME_FEATURE_HISTORY = sql.build_query(
    sql.ORDERS,
    """snapshots AS (
        SELECT company_id, customer_id, taken_at, min(tx_ts) AS earliest_tx_date, max(tx_ts) AS latest_tx_date,
               count(*) AS order_count, sum(amount) AS order_total
        FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH) months(taken_at)
        JOIN single_orders ON tx_ts < taken_at AND received_at < taken_at GROUP BY ALL)""",
    sql.lifetime_features_cte("history", "snapshots", as_of="taken_at"),
    f"SELECT company_id, customer_id, taken_at::DATE AS as_of_date, {sql.LIFETIME_COLUMNS}, churned FROM history",
)

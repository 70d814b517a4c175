"""DuckDB reference queries for the at-risk jobs."""

from churn_spark.plans import inputs_sql as sql
from churn_spark.plans.advice_sql import cohort_prompt_sql

NEXT_WEEK_AT_RISK = sql.build_query(
    sql.SCORED_WEEKLY,
    sql.FACTORS,
    f"""SELECT company_id, customer_id, {sql.WEEKLY_COLUMNS}, {sql.factor_subquery("weekly_forest", 1)} AS top_factor_1,
               {sql.factor_subquery("weekly_forest", 2)} AS top_factor_2
        FROM scored WHERE churn_prediction = 1""",
)

AT_RISK_SUMMARY = sql.build_query(
    sql.SCORED_WEEKLY,
    sql.FACTORS,
    f"""headline AS (
        SELECT churn_count,
               CASE WHEN churn_count > 0 THEN {sql.factor_subquery("weekly_forest", 1)} ELSE 'N/A' END AS top_factor_1,
               CASE WHEN churn_count > 0 THEN {sql.factor_subquery("weekly_forest", 2)} ELSE 'N/A' END AS top_factor_2,
               {cohort_prompt_sql(*(sql.factor_subquery("weekly_forest", rank, "feature") for rank in (1, 2)))} AS prompt
        FROM (SELECT count(*) AS churn_count FROM scored WHERE churn_prediction = 1))""",
    "SELECT *, 'advice:' || md5(prompt) AS recommendations FROM headline",
)

REVENUE_AT_RISK = sql.build_query(
    sql.WEEKLY,
    sql.scores_cte("scored", "weekly", "weekly_forest"),
    """SELECT company_id, count(*) AS n_customers, count(*) - count(churn_prediction) AS n_unscored,
              count(*) FILTER (churn_prediction = 1) AS n_at_risk,
              coalesce(sum(spend), 0)::DECIMAL(28,2) AS total_spend,
              coalesce(sum(spend) FILTER (churn_prediction = 1), 0)::DECIMAL(28,2) AS spend_at_risk,
              coalesce(sum(churn_probability * spend), 0) AS expected_loss
       FROM scored GROUP BY company_id""",
)

RETENTION_SHORTLIST = sql.build_query(
    sql.SCORED_WEEKLY,
    """SELECT company_id, customer_id,
              row_number() OVER (PARTITION BY company_id ORDER BY expected_loss DESC, customer_id)::INT AS offer_rank,
              score AS churn_probability, last12weeks_order_total, expected_loss
       FROM (SELECT *, score * last12weeks_order_total AS expected_loss FROM scored WHERE churn_prediction = 1)
       QUALIFY offer_rank <= 25""",
)

_RISK_STATUS_TEMPLATE = """CASE WHEN {0}.company_id IS NULL THEN 'absent' WHEN {0}.churn_prediction IS NULL THEN 'unscored'
                 WHEN {0}.churn_prediction = 1 THEN 'at_risk' ELSE 'safe' END"""
AT_RISK_CHANGES = sql.build_query(
    sql.WEEKLY,
    sql.window_sums_cte(
        "last_week", "week_end_date BETWEEN DATE '2025-05-25' AND DATE '2025-08-17'"
    ),
    sql.scores_cte("earlier", "last_week", "weekly_forest"),
    sql.scores_cte("later", "weekly", "weekly_forest"),
    f"""SELECT company_id, customer_id, CASE later.churn_prediction WHEN 1 THEN 'entered' ELSE 'left' END AS movement,
               {_RISK_STATUS_TEMPLATE.format("earlier")} AS previous_state, {_RISK_STATUS_TEMPLATE.format("later")} AS current_state,
               earlier.churn_probability AS previous_probability, later.churn_probability AS current_probability
        FROM earlier FULL JOIN later USING (company_id, customer_id)
        WHERE (previous_state = 'at_risk') <> (current_state = 'at_risk')""",
)

"""DuckDB reference queries for the expected output of the scoring jobs."""

from churn_spark.plans import inputs_sql as sql
from churn_spark.plans.advice_sql import CUSTOMER_PROMPT

SCORE_ROWS = sql.build_query(
    sql.SCORED_ROWS,
    f"SELECT row_id, customer_id, {sql.LIFETIME_COLUMNS}, note, churn_probability, churn_prediction FROM scored",
)

SCORE_BATCH = sql.build_query(
    sql.UPLOADS,
    sql.scores_cte("scored", "accepted_records", "lifetime_forest"),
    f"SELECT upload_id, customer_id, {sql.LIFETIME_COLUMNS}, note, churn_prediction FROM scored",
)

SCORE_EXPLAINED = sql.build_query(
    sql.REQUESTS,
    sql.FACTORS,
    sql.scores_cte("scored", "requests", "lifetime_forest"),
    f"""SELECT request_id, churn_prediction,
               {sql.factor_subquery("lifetime_forest", 1)} AS top_factor_1,
               {sql.factor_subquery("lifetime_forest", 1, "importance")} AS importance_1,
               {sql.factor_subquery("lifetime_forest", 2)} AS top_factor_2,
               {sql.factor_subquery("lifetime_forest", 2, "importance")} AS importance_2,
               CASE churn_prediction WHEN 1 THEN {CUSTOMER_PROMPT} ELSE '' END AS prompt,
               CASE churn_prediction WHEN 1 THEN 'advice:' || md5({CUSTOMER_PROMPT}) ELSE '' END AS recommendations
        FROM scored WHERE churn_prediction IS NOT NULL""",
)

CUSTOMER_RISK_TABLE = sql.build_query(
    sql.CURRENT_SUMMARY,
    sql.lifetime_features_cte("lifetime", "current_summary"),
    sql.WEEKLY,
    sql.scores_cte("l", "lifetime", "lifetime_forest"),
    sql.scores_cte("w", "weekly", "weekly_forest"),
    """SELECT company_id, customer_id, l.churn_probability AS lifetime_probability,
              w.churn_probability AS weekly_probability,
              CASE WHEN coalesce(l.churn_prediction, w.churn_prediction) IS NULL THEN 'unscored'
                   ELSE ['neither', 'lifetime', 'weekly', 'both']
                        [1 + coalesce(l.churn_prediction, 0) + 2 * coalesce(w.churn_prediction, 0)] END AS flagged_by
       FROM l FULL JOIN w USING (company_id, customer_id)""",
)

FEED_RESCORE = sql.build_query(
    sql.MERGED_SUMMARY,
    sql.lifetime_features_cte("kept", "current_summary"),
    sql.lifetime_features_cte("merged", "merged_summary WHERE new_orders > 0"),
    sql.scores_cte("earlier", "kept", "lifetime_forest"),
    sql.scores_cte("later", "merged", "lifetime_forest"),
    """SELECT company_id, customer_id, new_orders, earlier.churn_probability AS old_probability,
              later.churn_probability AS new_probability
       FROM later LEFT JOIN earlier USING (company_id, customer_id)""",
)

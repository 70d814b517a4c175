"""DuckDB reference queries for the explanation jobs that use stored models."""

from churn_spark.plans import inputs_sql as sql

TOP_FACTORS = sql.build_query(
    sql.FACTORS,
    """SELECT model_name, feature, caption, importance, factor_rank,
              CASE WHEN factor_rank <= 2 THEN 100 * importance
                  / nullif(sum(importance) FILTER (factor_rank <= 2) OVER (PARTITION BY model_name), 0)
              END AS impact_pct
       FROM factors""",
)

CUSTOMER_FACTOR_CONTRIBUTIONS = sql.build_query(
    sql.CONTRIBUTIONS,
    "SELECT company_id, customer_id, feature, contribution, factor_rank, churn_probability FROM contributions",
)

PARTIAL_DEPENDENCE = sql.build_query(
    """grid AS (
        SELECT 'days_since_last_order' AS varied, unnest([0, 30, 60, 90, 120, 150, 180])::DECIMAL(5,2) AS grid_value
        UNION ALL SELECT 'avg_order_count_weekly', unnest([0, 0.05, 0.1, 0.25, 0.5, 1])::DECIMAL(5,2))""",
    f"""trials AS (
        SELECT * REPLACE (
            CASE varied WHEN 'days_since_last_order' THEN grid_value ELSE days_since_last_order END
                AS days_since_last_order,
            CASE varied WHEN 'avg_order_count_weekly' THEN grid_value ELSE avg_order_count_weekly END
                AS avg_order_count_weekly)
        FROM (SELECT {sql.LIFETIME_COLUMNS}, unnest((SELECT list(grid) FROM grid), recursive := true)
              FROM scoring_rows WHERE {sql.all_finite(sql.LIFETIME_FEATURE_NAMES)}))""",
    sql.scores_cte("scored", "trials", "lifetime_forest"),
    """SELECT varied AS feature, grid_value, count(point_no) AS n_rows, avg(churn_probability) AS mean_probability,
              count(*) FILTER (churn_prediction = 1) AS n_flagged
       FROM grid LEFT JOIN scored USING (varied, grid_value) GROUP BY ALL""",
)

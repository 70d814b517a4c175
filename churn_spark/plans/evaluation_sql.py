"""DuckDB reference queries for the evaluation jobs."""

from churn_spark.plans import inputs_sql as sql

CONFUSION_MATRIX = sql.build_query(
    sql.SCORED_LIFETIME,
    """SELECT actual, predicted, count(point_no) AS n
       FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
       LEFT JOIN scored ON churned = actual AND churn_prediction = predicted GROUP BY ALL""",
)

CLASSIFICATION_REPORT = sql.build_query(
    sql.SCORED_WEEKLY,
    """classes AS (
        SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM (
            SELECT class,
                   (SELECT coalesce(avg((churned = class)::INT), 0) FROM scored WHERE churn_prediction = class) AS p,
                   (SELECT coalesce(avg((churn_prediction = class)::INT), 0) FROM scored WHERE churned = class) AS r,
                   (SELECT count(*) FROM scored WHERE churned = class) AS n
            FROM (VALUES (0), (1)) both_classes(class)))""",
    """SELECT class::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
       UNION ALL SELECT 'accuracy', a, a, a, n
                 FROM (SELECT coalesce(avg((churned = churn_prediction)::INT), 0) AS a, count(*) AS n FROM scored)
       UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
       UNION ALL SELECT 'weighted avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
                        sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM classes""",
)

ROC_AUC = sql.build_query(
    sql.COMPLETE_LIFETIME,
    sql.COMPLETE_WEEKLY,
    sql.scores_cte("l", "complete_lifetime", "lifetime%"),
    sql.scores_cte("w", "complete_weekly", "weekly%"),
    sql.roc_auc_cte(
        "areas",
        "(SELECT * FROM l UNION ALL BY NAME SELECT * FROM w)",
        "churned",
        "model_name",
    ),
    """SELECT model_name, coalesce(n_customers, 0) AS n_rows, coalesce(n_churned, 0) AS n_churned, roc_auc
       FROM model_bundles LEFT JOIN areas USING (model_name)""",
)

THRESHOLD_CURVE = sql.build_query(
    sql.SCORED_WEEKLY,
    """cut_offs AS (
        SELECT DISTINCT score, (sum(churned) OVER down)::BIGINT AS tp, (sum(1 - churned) OVER down)::BIGINT AS fp,
               sum(churned) OVER () AS churners, sum(1 - churned) OVER () AS stayers
        FROM scored WINDOW down AS (ORDER BY score DESC))""",
    """SELECT score::DECIMAL(7,6) AS threshold, tp AS true_positives, fp AS false_positives,
              tp / (tp + fp) AS "precision", tp / greatest(churners, 1) AS recall,
              fp / greatest(stayers, 1) AS false_positive_rate, 2 * tp / (tp + fp + churners) AS f1,
              row_number() OVER (ORDER BY f1 DESC, score DESC) = 1 AS is_best
       FROM cut_offs""",
)

COMPANY_METRICS = sql.build_query(
    sql.SCORED_WEEKLY,
    sql.roc_auc_cte("areas", "scored", "churned", "company_id"),
    """SELECT company_id, n_customers, n_churned, n_flagged, accuracy, n_caught / greatest(n_flagged, 1) AS "precision",
              n_caught / greatest(n_churned, 1) AS recall, roc_auc
       FROM areas""",
)

WEEKLY_BACKTEST = sql.build_query(
    sql.outcomes_cte("outcomes", "2024-03-31", "2025-05-25"),
    sql.scores_cte("scored", "outcomes", "weekly_forest"),
    sql.roc_auc_cte("areas", "scored", "churned_later", "as_of_date"),
    "SELECT as_of_date, n_customers, n_flagged, n_churned, n_caught, roc_auc FROM areas",
)

LIFT_DECILES = sql.build_query(
    sql.OUTCOMES,
    sql.scores_cte("scored", "outcomes", "weekly_forest"),
    """ranked AS (
        SELECT churned_later, row_number() OVER (ORDER BY score DESC, company_id, customer_id) AS place,
               (10 * (place - 1) // count(*) OVER () + 1)::INT AS decile
        FROM scored)""",
    """SELECT decile, count(*) AS n_customers, sum(churned_later)::BIGINT AS n_churned,
              avg(churned_later) / (SELECT nullif(avg(churned_later), 0) FROM ranked) AS lift,
              sum(sum(churned_later)) OVER (ORDER BY decile) / (SELECT nullif(sum(churned_later), 0) FROM ranked)
                  AS cumulative_capture
       FROM ranked GROUP BY decile""",
)

CALIBRATION_BINS = sql.build_query(
    sql.OUTCOMES,
    sql.scores_cte("scored", "outcomes", "weekly%"),
    """SELECT model_name, least(floor(10 * score::DECIMAL(7,6)), 9)::INT AS bin, count(*) AS n_customers,
              avg(score) AS mean_probability, avg(churned_later) AS churn_rate,
              avg(pow(score - churned_later, 2)) AS brier_score
       FROM scored GROUP BY ALL""",
)

MODEL_VERSION_CHANGES = sql.build_query(
    sql.SCORED_WEEKLY,
    sql.scores_cte("older", "complete_weekly", "weekly_forest_old"),
    """SELECT company_id, count(*) AS n_customers,
              count(*) FILTER (o.churn_prediction + n.churn_prediction = 2) AS n_both,
              count(*) FILTER (o.churn_prediction > n.churn_prediction) AS n_old_only,
              count(*) FILTER (o.churn_prediction < n.churn_prediction) AS n_new_only,
              avg(abs(o.churn_probability - n.churn_probability)) AS mean_abs_change,
              max(abs(o.churn_probability - n.churn_probability)) AS max_abs_change
       FROM older o JOIN scored n USING (company_id, customer_id) GROUP BY company_id""",
)

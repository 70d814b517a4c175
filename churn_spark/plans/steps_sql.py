"""DuckDB reference queries for the expected output of the individual pipeline steps."""

from churn_spark.plans import inputs_sql as sql
from churn_spark.plans.advice_sql import CUSTOMER_PROMPT
from churn_spark.plans.at_risk_sql import NEXT_WEEK_AT_RISK


def _build_lifetime_query(columns: str) -> str:
    return sql.build_query(
        sql.LIFETIME, f"SELECT company_id, customer_id, {columns} FROM lifetime"
    )


def _z_score_sql(name: str) -> str:
    from_clause = f"FROM model_features WHERE model_name = 'lifetime_forest' AND feature = '{name}'"
    return f"({name} - (SELECT mean {from_clause})) / (SELECT scale {from_clause}) AS z_{name}"


UPLOADED_RECORDS = sql.build_query(
    sql.UPLOADS, "SELECT * EXCLUDE (line_no), line_no FROM accepted_records"
)

EXPORT_SCORING_ROWS = f"""
    SELECT row_id, nullif(customer_id, '') AS customer_id, {sql.LIFETIME_COLUMNS}, nullif(note, '') AS note
    FROM scoring_rows"""

SCORE_WITH_STORED_MODELS = sql.build_query(
    sql.scores_cte("scored", "scoring_rows", "lifetime%"),
    "SELECT row_id, model_name, churn_probability FROM scored",
)

MODEL_INPUTS = f"SELECT row_id, {sql.LIFETIME_COLUMNS} FROM scoring_rows"

TRAILING_WEEKS = f"SELECT * FROM customer_tx_weekly WHERE {sql.IN_WINDOW}"

LABEL_SCORING_ROWS = f"""
    SELECT row_id, {sql.LIFETIME_CHURN_RULE} AS churned
    FROM (SELECT * REPLACE (nullif(days_since_last_order, 'NaN') AS days_since_last_order) FROM scoring_rows)"""

LABEL_CUSTOMERS = sql.build_query(
    sql.WEEKLY, "SELECT company_id, customer_id, churned FROM weekly"
)

TRAINABLE_RECORDS = sql.build_query(
    sql.COMPLETE_LIFETIME,
    f"SELECT company_id, customer_id, {sql.LIFETIME_COLUMNS}, churned FROM complete_lifetime",
)

FLAGGED_CUSTOMERS = sql.build_query(
    sql.SCORED_WEEKLY,
    f"SELECT company_id, customer_id, {sql.WEEKLY_COLUMNS}, churn_probability FROM scored WHERE churn_prediction = 1",
)

FLAGGED_WITH_FACTORS = NEXT_WEEK_AT_RISK

REPORT_PREVIEW = f"SELECT * EXCLUDE (company_id) FROM ({NEXT_WEEK_AT_RISK})"

SUMS_IN_CUSTOMER_ORDER = f"""
    SELECT company_id, customer_id, sum(order_count)::BIGINT AS last12weeks_order_count,
           sum(order_total)::DECIMAL(28,2) AS last12weeks_order_total,
           sum(discount_total)::DECIMAL(28,2) AS last12weeks_discount_total,
           sum(loyalty_earned)::BIGINT AS last12weeks_loyalty_earned
    FROM customer_tx_weekly WHERE {sql.IN_WINDOW} GROUP BY ALL ORDER BY 1, 2"""

FACTOR_SHARES = sql.build_query(
    sql.CONTRIBUTIONS,
    f"""SELECT company_id, customer_id, factor_rank, {sql.CAPTION} AS caption,
               100 * impact / nullif(sum(impact) OVER (PARTITION BY point_no), 0) AS impact_pct
        FROM (SELECT *, greatest(contribution, 0) AS impact FROM contributions) WHERE factor_rank <= 2""",
)

ACTIVE_PERIODS = _build_lifetime_query(
    "span AS span_days, ceil(span / 7)::BIGINT AS active_weeks, ceil(span / 30)::BIGINT AS active_months"
)
DAYS_SINCE_LAST_ORDER = _build_lifetime_query("days_since_last_order")
AVG_ORDER_COUNT_WEEKLY = _build_lifetime_query("avg_order_count_weekly")
AVG_ORDER_COUNT_MONTHLY = _build_lifetime_query("avg_order_count_monthly")
AVG_ORDER_TOTAL_WEEKLY = _build_lifetime_query("avg_order_total_weekly")
AVG_ORDER_TOTAL_MONTHLY = _build_lifetime_query("avg_order_total_monthly")

CAPTIONED_FEATURES = sql.build_query(
    sql.WEEKLY,
    f"""SELECT *, {sql.CAPTION} AS caption FROM (
            SELECT company_id, customer_id, unnest({sql.WEEKLY_FEATURE_NAMES}) AS feature,
                   unnest([{sql.WEEKLY_COLUMNS}]) AS value
            FROM weekly)""",
)

CUSTOMER_PROMPTS = sql.build_query(
    sql.FACTORS, f"SELECT row_id, {CUSTOMER_PROMPT} AS prompt FROM scoring_rows"
)

STANDARDISED_ROWS = f"""
    SELECT row_id, {", ".join(map(_z_score_sql, sql.LIFETIME_FEATURE_NAMES))}
    FROM scoring_rows WHERE {sql.all_finite(sql.LIFETIME_FEATURE_NAMES)}"""

WEIGHTED_RECORDS = sql.build_query(
    sql.COMPLETE_LIFETIME,
    """SELECT company_id, customer_id, churned,
              count(*) OVER () / (count(DISTINCT churned) OVER () * count(*) OVER (PARTITION BY churned)) AS weight
       FROM complete_lifetime""",
)

LIFETIME_PREDICTIONS = sql.build_query(
    sql.SCORED_LIFETIME, "SELECT company_id, customer_id, churn_prediction FROM scored"
)

WEEKLY_PROBABILITIES = sql.build_query(
    sql.SCORED_WEEKLY, "SELECT company_id, customer_id, churn_probability FROM scored"
)

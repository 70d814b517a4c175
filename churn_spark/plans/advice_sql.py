"""DuckDB reference queries for the advice jobs.

The queries assume a stub service that responds with the prompt's MD5 hash and, for customer-level prompts,
fails if the hash starts with 0.
"""

from churn_spark.plans import inputs_sql as sql


def _factor_bullet_sql(rank: int) -> str:
    caption, importance = (
        sql.factor_subquery("lifetime_forest", rank, column)
        for column in ("caption", "importance")
    )
    return f"printf('- %s (Impact: %.3f)', {caption}, {importance})"


def _feature_line_sql(caption: str, feature: str, unit: str = "") -> str:
    return f"'{caption}: ' || CASE WHEN isfinite({feature}) THEN '{unit}' || {feature}::VARCHAR ELSE 'N/A' END"


CUSTOMER_PROMPT = f"""concat_ws(chr(10),
    'Our churn model flags this customer. It leans most on:', {_factor_bullet_sql(1)}, {_factor_bullet_sql(2)}, '',
    'The customer''s own figures:',
    {_feature_line_sql("Days Since Last Order", "days_since_last_order")},
    {_feature_line_sql("Average Weekly Order Count", "avg_order_count_weekly")},
    {_feature_line_sql("Average Monthly Order Count", "avg_order_count_monthly")},
    {_feature_line_sql("Average Weekly Order Total", "avg_order_total_weekly", "$")},
    {_feature_line_sql("Average Monthly Order Total", "avg_order_total_monthly", "$")}, '',
    'Suggest 3-4 short, concrete retention actions that address these factors: immediate ones '
    || '(within 24-48 hours), medium-term ones (within 1-2 weeks) and long-term ones.')"""


def cohort_prompt_sql(first_factor: str, second_factor: str) -> str:
    return f"""concat_ws(chr(10),
        'Across our customers, churn risk depends most on:', '- ' || {first_factor}, '- ' || {second_factor}, '',
        'Suggest 3-4 strategies that address these factors, covering customer engagement, '
        || 'retention campaigns, the product or service, and the customer experience.')"""


CUSTOMER_RECOMMENDATIONS = sql.build_query(
    sql.FACTORS,
    sql.SCORED_ROWS,
    f"""prompted AS (
        SELECT row_id, churn_prediction, CASE churn_prediction WHEN 1 THEN {CUSTOMER_PROMPT} ELSE '' END AS prompt
        FROM scored)""",
    """called AS (
        SELECT *, CASE WHEN prompt = '' THEN 'skipped' WHEN md5(prompt) LIKE '0%' THEN 'failed' ELSE 'ok' END AS status
        FROM prompted)""",
    """SELECT row_id, churn_prediction, prompt,
              CASE status WHEN 'ok' THEN 'advice:' || md5(prompt)
                   WHEN 'failed' THEN 'Error generating recommendations: rehearsed outage' ELSE '' END
                   AS recommendations,
              status
       FROM called""",
)

_COMPANY_PROMPTS_CTE = f"""{sql.CONTRIBUTIONS}, company_prompts AS (
    SELECT company_id, churn_count, {cohort_prompt_sql("ranked[1]", "ranked[2]")} AS prompt FROM (
        SELECT company_id, min(n) AS churn_count, list(feature ORDER BY total DESC, feature_no) AS ranked
        FROM (SELECT company_id, feature, feature_no, count(*) AS n, sum(contribution) AS total
              FROM contributions GROUP BY ALL)
        GROUP BY company_id))"""

COMPANY_PROMPTS = sql.build_query(_COMPANY_PROMPTS_CTE, "SELECT * FROM company_prompts")

COMPANY_RECOMMENDATIONS = sql.build_query(
    _COMPANY_PROMPTS_CTE,
    "SELECT *, 'advice:' || md5(prompt) AS recommendations, 'ok' AS status FROM company_prompts",
)

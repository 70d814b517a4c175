"""DuckDB reference queries for the data quality jobs."""

from churn_spark.plans import inputs_sql as sql


def _build_audit_query(
    table: str,
    key: str,
    dates: list[str],
    figures: list[str],
    future: str,
    bad_dates: str,
) -> str:
    row_expr = f"row(customer_id, {', '.join(dates + figures)})"
    return f"""
        SELECT '{table}' AS source_table, company_id, count(*) AS n_rows,
               count(*) - count(DISTINCT {row_expr}) AS n_copies,
               count(DISTINCT {row_expr}) - count(DISTINCT row({key})) AS n_extra_keys,
               count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in dates + figures)}) AS n_null,
               count(*) FILTER ({" OR ".join(f"{name} < 0" for name in figures)}) AS n_negative,
               count(*) FILTER ({future}) AS n_future, count(*) FILTER ({bad_dates}) AS n_bad_dates
        FROM {table} GROUP BY company_id"""


def _matching_feature_names(condition_template: str) -> str:
    cases = (
        f"CASE WHEN {condition_template.format(name)} THEN '{name}' END"
        for name in sql.LIFETIME_FEATURE_NAMES
    )
    return f"concat_ws(',', {', '.join(cases)})"


_SUMMARY_AUDIT = _build_audit_query(
    "customer_tx_summary",
    key="customer_id",
    dates=["earliest_tx_date", "latest_tx_date"],
    figures=["order_count", "order_total"],
    future=f"latest_tx_date > {sql.AS_OF}",
    bad_dates="earliest_tx_date > latest_tx_date",
)
_WEEKLY_AUDIT = _build_audit_query(
    "customer_tx_weekly",
    key="customer_id, week_end_date",
    dates=["week_end_date"],
    figures=["order_count", "order_total", "discount_total", "loyalty_earned"],
    future="week_end_date > DATE '2025-08-24'",
    bad_dates="dayname(week_end_date) <> 'Sunday'",
)
SOURCE_QUALITY_AUDIT = f"{_SUMMARY_AUDIT} UNION ALL {_WEEKLY_AUDIT}"

SOURCE_RECONCILIATION = sql.build_query(
    sql.CURRENT_SUMMARY,
    """SELECT company_id, customer_id,
              CASE WHEN w.company_id IS NULL THEN 'summary_only' WHEN s.company_id IS NULL THEN 'weekly_only'
                   WHEN order_count IS DISTINCT FROM weekly_count THEN 'count_differs'
                   WHEN order_total IS DISTINCT FROM weekly_total THEN 'total_differs' END AS problem,
              order_count AS summary_count, weekly_count, order_total AS summary_total, weekly_total
       FROM current_summary s FULL JOIN (
           SELECT company_id, customer_id, sum(order_count)::BIGINT AS weekly_count,
                  sum(order_total)::DECIMAL(28,2) AS weekly_total
           FROM customer_tx_weekly GROUP BY ALL) w USING (company_id, customer_id)
       WHERE problem IS NOT NULL""",
)

JSON_RECORDS = sql.build_query(
    sql.REQUESTS,
    f"""SELECT request_id, {sql.LIFETIME_COLUMNS}, {_matching_feature_names("{0} IS NULL")} AS invalid_fields,
               invalid_fields = '' AS is_valid
        FROM requests""",
)

UPLOAD_VALIDATION = sql.build_query(
    sql.UPLOADS,
    """SELECT upload_id, status, CASE WHEN status = 'missing_column' THEN absent END AS missing_columns,
              CASE WHEN status = 'ok' THEN n_records END AS n_records,
              CASE WHEN status = 'ok' THEN n_incomplete END AS n_incomplete
       FROM ledger""",
)

_MAX_VALUE_TEMPLATE = "CASE '{0}' WHEN 'avg_order_total_weekly' THEN 5000 WHEN 'avg_order_total_monthly' THEN 20000 END"
VALIDATE_RANGES = f"""
    SELECT row_id, customer_id, {_matching_feature_names("{0} IS NULL OR NOT isfinite({0})")} AS missing_fields,
           {_matching_feature_names("isfinite({0}) AND ({0} < 0 OR {0} > " + _MAX_VALUE_TEMPLATE + ")")} AS violations,
           missing_fields = '' AND violations = '' AS is_valid
    FROM scoring_rows"""

FEATURE_DRIFT = sql.build_query(
    sql.COMPLETE_LIFETIME,
    f"""observed AS (
        SELECT is_baseline, unnest({sql.LIFETIME_FEATURE_NAMES}) AS feature,
               round(unnest([{sql.LIFETIME_COLUMNS}]), 6) AS value
        FROM (SELECT true AS is_baseline, {sql.LIFETIME_COLUMNS} FROM complete_lifetime UNION ALL
              SELECT false, {sql.LIFETIME_COLUMNS} FROM scoring_rows WHERE {sql.all_finite(sql.LIFETIME_FEATURE_NAMES)}))""",
    f"""sizes AS (
        SELECT feature, count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_scored,
               list(value ORDER BY value) FILTER (is_baseline) AS ranked
        FROM (SELECT unnest({sql.LIFETIME_FEATURE_NAMES}) AS feature) LEFT JOIN observed USING (feature) GROUP BY feature)""",
    """deciles AS (
        SELECT feature, n_baseline, n_scored, [ranked[ceil(k * n_baseline / 10)::INT] FOR k IN range(1, 10)] AS edges
        FROM sizes)""",
    """shares AS (
        SELECT feature, (count(*) FILTER (is_baseline) + 0.5) / (n_baseline + 5) AS b,
               (count(*) FILTER (NOT is_baseline) + 0.5) / (n_scored + 5) AS s
        FROM (SELECT *, unnest(range(10)) AS bin FROM deciles) LEFT JOIN (
            SELECT feature, is_baseline, len([edge FOR edge IN edges IF edge < value]) AS bin
            FROM observed JOIN deciles USING (feature)) USING (feature, bin)
        GROUP BY feature, bin, n_baseline, n_scored)""",
    """gaps AS (
        SELECT feature, abs(count(*) FILTER (is_baseline) OVER up_to / n_baseline
                            - count(*) FILTER (NOT is_baseline) OVER up_to / n_scored) AS gap
        FROM observed JOIN deciles USING (feature) WINDOW up_to AS (PARTITION BY feature ORDER BY value))""",
    """SELECT feature, n_baseline, n_scored, CASE WHEN least(n_baseline, n_scored) > 0 THEN psi END AS psi,
              CASE WHEN least(n_baseline, n_scored) > 0 THEN ks END AS ks
       FROM deciles JOIN (SELECT feature, sum((s - b) * ln(s / b)) AS psi FROM shares GROUP BY 1) USING (feature)
       LEFT JOIN (SELECT feature, max(gap) AS ks FROM gaps GROUP BY 1) USING (feature)""",
)

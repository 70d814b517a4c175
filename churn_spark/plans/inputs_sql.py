"""Shared common table expressions (CTEs) for the jobs' DuckDB reference queries.

They hard-code every date and threshold for a single as-of time and share no code with the Spark jobs,
so they provide an independent check of the results. They favour readability over performance.
"""

AS_OF = "TIMESTAMP '2025-08-24 06:00:00'"
IN_WINDOW = "week_end_date >= DATE '2025-06-01'"

LIFETIME_FEATURE_NAMES = [
    "days_since_last_order",
    "avg_order_count_weekly",
    "avg_order_count_monthly",
    "avg_order_total_weekly",
    "avg_order_total_monthly",
]
WEEKLY_FEATURE_NAMES = [
    "last12weeks_order_count",
    "last12weeks_order_total",
    "last12weeks_discount_total",
    "last12weeks_loyalty_earned",
]
LIFETIME_COLUMNS = ", ".join(LIFETIME_FEATURE_NAMES)
WEEKLY_COLUMNS = ", ".join(WEEKLY_FEATURE_NAMES)

LIFETIME_CHURN_RULE = "CASE WHEN days_since_last_order > 90 OR avg_order_count_weekly < 0.1 THEN 1 ELSE 0 END"
WINDOW_SUMS = """
    sum(order_count)::BIGINT AS last12weeks_order_count,
    sum(order_total)::DOUBLE AS last12weeks_order_total,
    sum(discount_total)::DOUBLE AS last12weeks_discount_total,
    sum(loyalty_earned)::BIGINT AS last12weeks_loyalty_earned,
    CASE WHEN sum(order_count) < 2 OR sum(order_total) < 50 THEN 1 ELSE 0 END AS churned"""


def build_query(*parts: str) -> str:
    """Build a query from one or more CTEs followed by the final ``SELECT``."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])}\n{parts[-1]}"


def days(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def all_finite(columns: list[str]) -> str:
    return " AND ".join(
        f"coalesce(isfinite({column}::DOUBLE), false)" for column in columns
    )


def lifetime_features_cte(name: str, summary_table: str, as_of: str = AS_OF) -> str:
    avg_columns = ", ".join(
        f"CASE WHEN span = 0 THEN 0 ELSE order_{metric}::DOUBLE / nullif(ceil(span / {period_days}), 0) END "
        f"AS avg_order_{metric}_{period}"
        for metric in ("count", "total")
        for period, period_days in (("weekly", 7), ("monthly", 30))
    )
    return f"""{name} AS (
        SELECT *, {LIFETIME_CHURN_RULE} AS churned FROM (
            SELECT *, {days("latest_tx_date", as_of)} AS days_since_last_order, {avg_columns}
            FROM (SELECT *, {days("earliest_tx_date", "latest_tx_date")} AS span FROM {summary_table})))"""


def window_sums_cte(
    name: str, condition: str, weekly_table: str = "customer_tx_weekly"
) -> str:
    return f"""{name} AS (
        SELECT company_id, customer_id, {WINDOW_SUMS}, sum(order_total) AS spend
        FROM {weekly_table} WHERE {condition} GROUP BY company_id, customer_id)"""


def outcomes_cte(name: str, first_cutoff: str, last_cutoff: str) -> str:
    return f"""{name} AS (
        SELECT *, (
            SELECT CASE WHEN coalesce(sum(order_count), 0) < 2 OR coalesce(sum(order_total), 0) < 50 THEN 1 ELSE 0 END
            FROM customer_tx_weekly later
            WHERE later.company_id = past.company_id AND later.customer_id = past.customer_id
              AND later.week_end_date BETWEEN as_of_date + 1 AND as_of_date + 84) AS churned_later
        FROM (
            SELECT company_id, customer_id, as_of_date, {WINDOW_SUMS}
            FROM (SELECT unnest(generate_series(DATE '{first_cutoff}', DATE '{last_cutoff}', INTERVAL 28 DAY))::DATE AS as_of_date)
            JOIN customer_tx_weekly ON week_end_date BETWEEN as_of_date - 84 AND as_of_date
            GROUP BY company_id, customer_id, as_of_date) past
        WHERE {all_finite(WEEKLY_FEATURE_NAMES)})"""


def scores_cte(name: str, input_table: str, model_pattern: str) -> str:
    """Build CTEs that score ``input_table`` with each model whose name is ``LIKE`` ``model_pattern``.

    Trees are traversed recursively, one node at a time. ``<name>_walk`` records each step of the decision
    path, with the change in predicted probability and the split feature it is attributed to.
    """
    features = (
        LIFETIME_FEATURE_NAMES
        if model_pattern.startswith("lifetime")
        else WEEKLY_FEATURE_NAMES
    )
    feature_value = f"CASE feature {' '.join(f"WHEN '{feature}' THEN {feature}::DOUBLE" for feature in features)} END"
    return f"""{name}_rows AS MATERIALIZED (
        SELECT row_number() OVER () AS point_no, *
        FROM (SELECT *, unnest((SELECT list(model_name) FROM model_bundles WHERE model_name LIKE '{model_pattern}'))
                        AS model_name FROM {input_table})),
    {name}_points AS MATERIALIZED (
        SELECT point_no, model_name, feature_no, coefficient, ({feature_value} - mean) / scale AS z
        FROM {name}_rows JOIN model_features USING (model_name) WHERE {all_finite(features)}),
    {name}_walk AS (
        SELECT point_no, n.model_name, tree_no, n.feature_no, threshold, left_no, right_no,
               weight_1 / (weight_0 + weight_1) AS share, -1 AS credited_no, 0::DOUBLE AS credit
        FROM {name}_points p JOIN forest_nodes n USING (model_name) WHERE p.feature_no = 0 AND node_no = 0
        UNION ALL
        SELECT w.point_no, n.model_name, n.tree_no, n.feature_no, n.threshold, n.left_no, n.right_no,
               weight_1 / (weight_0 + weight_1), w.feature_no, weight_1 / (weight_0 + weight_1) - w.share
        FROM (SELECT w.*, CASE WHEN z <= threshold THEN left_no ELSE right_no END AS node_no
              FROM {name}_walk w JOIN {name}_points p USING (point_no, feature_no)) w
        JOIN forest_nodes n USING (model_name, tree_no, node_no)),
    {name} AS (
        SELECT *, (churn_probability > 0.5)::INT AS churn_prediction, round(churn_probability, 6) AS score FROM (
            SELECT r.*, CASE kind WHEN 'forest' THEN vote ELSE 1 / (1 + exp(-(intercept + margin))) END
                        AS churn_probability
            FROM {name}_rows r JOIN model_bundles USING (model_name)
            LEFT JOIN (SELECT point_no, avg(share) AS vote FROM {name}_walk WHERE feature_no = -1 GROUP BY 1)
                USING (point_no)
            LEFT JOIN (SELECT point_no, sum(coefficient * z) AS margin FROM {name}_points GROUP BY 1)
                USING (point_no)))"""


def roc_auc_cte(name: str, scored_table: str, label_col: str, group_by: str) -> str:
    """Build a CTE with each group's ROC AUC (rank-sum formula), accuracy and confusion matrix counts."""
    return f"""{name} AS (
        SELECT {group_by}, count(*) AS n_customers, sum({label_col})::BIGINT AS n_churned,
               sum(churn_prediction)::BIGINT AS n_flagged, sum({label_col} * churn_prediction)::BIGINT AS n_caught,
               avg(({label_col} = churn_prediction)::INT) AS accuracy,
               (sum(mid_rank * {label_col}) - n_churned * (n_churned + 1) / 2)
                   / nullif(n_churned * (n_customers - n_churned), 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank FROM {scored_table})
        GROUP BY {group_by})"""


LIFETIME = lifetime_features_cte("lifetime", "customer_tx_summary")
WEEKLY = window_sums_cte("weekly", IN_WINDOW)
COMPLETE_LIFETIME = f"{LIFETIME}, complete_lifetime AS (SELECT * FROM lifetime WHERE {all_finite(LIFETIME_FEATURE_NAMES)})"
COMPLETE_WEEKLY = f"{WEEKLY}, complete_weekly AS (SELECT * FROM weekly WHERE {all_finite(WEEKLY_FEATURE_NAMES)})"
SCORED_LIFETIME = f"{COMPLETE_LIFETIME}, {scores_cte('scored', 'complete_lifetime', 'lifetime_forest')}"
SCORED_WEEKLY = (
    f"{COMPLETE_WEEKLY}, {scores_cte('scored', 'complete_weekly', 'weekly_forest')}"
)
SCORED_ROWS = scores_cte("scored", "scoring_rows", "lifetime_forest")
OUTCOMES = outcomes_cte("outcomes", "2025-05-25", "2025-05-25")

CURRENT_SUMMARY = """current_summary AS (
    SELECT * FROM customer_tx_summary
    QUALIFY row_number() OVER (
        PARTITION BY company_id, customer_id
        ORDER BY latest_tx_date DESC NULLS LAST, order_count DESC NULLS LAST,
                 order_total DESC NULLS LAST, earliest_tx_date DESC NULLS LAST) = 1)"""

ORDERS = """single_orders AS (
    SELECT DISTINCT *, date_trunc('week', tx_ts)::DATE + 6 AS week_end_date
    FROM customer_tx_feed WHERE customer_id IS NOT NULL AND tx_ts IS NOT NULL)"""

ORDER_SUMMARY = f"""{ORDERS}, order_summary AS (
    SELECT company_id, customer_id, min(tx_ts) AS earliest_tx_date, max(tx_ts) AS latest_tx_date,
           count(*) AS order_count, sum(amount)::DECIMAL(18,2) AS order_total
    FROM single_orders GROUP BY ALL)"""

ORDER_WEEKS = f"""{ORDERS}, order_weeks AS (
    SELECT company_id, customer_id, week_end_date, count(*) AS order_count, sum(amount)::DECIMAL(18,2) AS order_total,
           sum(discount)::DECIMAL(18,2) AS discount_total, sum(points)::BIGINT AS loyalty_earned
    FROM single_orders GROUP BY ALL)"""

MERGED_SUMMARY = f"""{CURRENT_SUMMARY}, {ORDER_SUMMARY}, merged_summary AS (
    SELECT company_id, customer_id,
           least(s.earliest_tx_date, o.earliest_tx_date) AS earliest_tx_date,
           greatest(s.latest_tx_date, o.latest_tx_date) AS latest_tx_date,
           coalesce(s.order_count + o.order_count, s.order_count, o.order_count) AS order_count,
           coalesce(s.order_total + o.order_total, s.order_total, o.order_total)::DECIMAL(18,2) AS order_total,
           CASE WHEN s.company_id IS NULL THEN 'inserted' WHEN o.company_id IS NULL THEN 'unchanged'
                ELSE 'updated' END AS action,
           o.order_count AS new_orders
    FROM current_summary s FULL JOIN order_summary o USING (company_id, customer_id))"""

SUNDAYS = """sundays AS (
    SELECT unnest(generate_series(DATE '2024-01-07', DATE '2025-08-24', INTERVAL 7 DAY))::DATE AS as_of_date)"""

WEEKLY_HISTORY = f"""{SUNDAYS}, history AS (
    SELECT company_id, customer_id, as_of_date, {WINDOW_SUMS}
    FROM sundays JOIN customer_tx_weekly ON week_end_date BETWEEN as_of_date - 84 AND as_of_date
    GROUP BY company_id, customer_id, as_of_date)"""

ORDER_TIMES = f"""order_times AS (
    SELECT *, lead(tx_ts) OVER (PARTITION BY company_id, customer_id ORDER BY tx_ts) AS next_ts
    FROM (SELECT DISTINCT company_id, customer_id, tx_ts FROM customer_tx_feed
          WHERE customer_id IS NOT NULL AND tx_ts <= {AS_OF}))"""

CAPTION = """CASE feature
    WHEN 'days_since_last_order' THEN 'Days Since Last Order'
    WHEN 'avg_order_count_weekly' THEN 'Average Weekly Order Count'
    WHEN 'avg_order_count_monthly' THEN 'Average Monthly Order Count'
    WHEN 'avg_order_total_weekly' THEN 'Average Weekly Order Total'
    WHEN 'avg_order_total_monthly' THEN 'Average Monthly Order Total'
    WHEN 'last12weeks_order_count' THEN 'Last 12 Weeks Order Count'
    WHEN 'last12weeks_order_total' THEN 'Last 12 Weeks Order Total'
    WHEN 'last12weeks_discount_total' THEN 'Last 12 Weeks Discount Total'
    WHEN 'last12weeks_loyalty_earned' THEN 'Last 12 Weeks Loyalty Earned'
    ELSE feature END"""

FACTORS = f"""impurities AS (SELECT *, 2 * weight_0 * weight_1 / (weight_0 + weight_1) AS impurity FROM forest_nodes),
gains AS (
    SELECT p.model_name, p.tree_no, p.feature_no, p.impurity - l.impurity - r.impurity AS gain,
           sum(gain) OVER (PARTITION BY p.model_name, p.tree_no) AS tree_gain
    FROM impurities p
    JOIN impurities l ON (l.model_name, l.tree_no, l.node_no) = (p.model_name, p.tree_no, p.left_no)
    JOIN impurities r ON (r.model_name, r.tree_no, r.node_no) = (p.model_name, p.tree_no, p.right_no)
    QUALIFY tree_gain > 0),
factors AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature_no)::INT AS factor_rank
    FROM (
        SELECT model_name, feature_no, feature, {CAPTION} AS caption,
               CASE kind WHEN 'linear' THEN abs(coefficient) ELSE coalesce(shares / n_trees, 0) END AS importance
        FROM model_features JOIN model_bundles USING (model_name)
        LEFT JOIN (SELECT model_name, feature_no, sum(gain / tree_gain) AS shares FROM gains GROUP BY ALL)
            USING (model_name, feature_no)
        LEFT JOIN (SELECT model_name, count(DISTINCT tree_no) AS n_trees FROM gains GROUP BY ALL)
            USING (model_name)))"""


def factor_subquery(model: str, rank: int, column: str = "caption") -> str:
    return f"(SELECT {column} FROM factors f WHERE f.model_name = '{model}' AND f.factor_rank = {rank})"


CONTRIBUTIONS = f"""{SCORED_WEEKLY}, contributions AS (
    SELECT *, row_number() OVER (PARTITION BY point_no ORDER BY contribution DESC, feature_no)::INT AS factor_rank
    FROM (
        SELECT point_no, company_id, customer_id, feature_no, feature, churn_probability,
               coalesce(credit, 0) / (SELECT count(DISTINCT tree_no) FROM scored_walk) AS contribution
        FROM scored JOIN model_features USING (model_name)
        LEFT JOIN (SELECT point_no, credited_no AS feature_no, sum(credit) AS credit FROM scored_walk GROUP BY 1, 2)
            USING (point_no, feature_no)
        WHERE churn_prediction = 1))"""


def parse_finite_double(expr: str) -> str:
    is_decimal = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


_JSON_FEATURE_COLUMNS = ", ".join(
    f"arg_max_null(text, id) FILTER (key = '{name}') AS {name}"
    for name in LIFETIME_FEATURE_NAMES
)
REQUESTS = f"""deliveries AS (
    SELECT request_id, received_at, body, count(*) AS n_rows FROM score_requests GROUP BY ALL),
members AS (
    SELECT request_id, {_JSON_FEATURE_COLUMNS} FROM (
        SELECT request_id, key, id, value ->> '$' AS text
        FROM deliveries, json_each(CASE WHEN json_valid(body) THEN body ELSE '[]' END))
    GROUP BY request_id),
requests AS (
    SELECT request_id, received_at, n_rows, {", ".join(f"{parse_finite_double(name)} AS {name}" for name in LIFETIME_FEATURE_NAMES)}
    FROM deliveries LEFT JOIN members USING (request_id))"""

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_CSV_COLUMNS = ", ".join(
    f"nullif(cells[list_position(header, '{name}')], '') AS {name}"
    for name in [*LIFETIME_FEATURE_NAMES, "customer_id", "note"]
)
_HAS_INVALID_VALUE = " OR ".join(
    f"({name} IS NOT NULL AND {parse_finite_double(name)} IS NULL)"
    for name in LIFETIME_FEATURE_NAMES
)
UPLOADS = rf"""texts AS (SELECT upload_id, regexp_replace(content, '^\x{{FEFF}}', '') AS text FROM score_uploads),
csv_lines AS (
    SELECT upload_id, line_no, [
        CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1)] AS cells
    FROM (SELECT upload_id, unnest(found) AS line, (generate_subscripts(found, 1) - 1)::INT AS line_no
          FROM (SELECT upload_id, regexp_extract_all(text, '(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n])+') AS found FROM texts))),
headers AS (SELECT upload_id, cells AS header FROM csv_lines WHERE line_no = 0),
csv_records AS (
    SELECT upload_id, line_no, len(cells) > len(header) AS is_long, {_CSV_COLUMNS}
    FROM csv_lines JOIN headers USING (upload_id) WHERE line_no > 0),
ledger AS (
    SELECT upload_id, coalesce(n_records, 0) AS n_records, coalesce(n_incomplete, 0) AS n_incomplete,
           array_to_string([name FOR name IN {sorted(LIFETIME_FEATURE_NAMES)} IF NOT list_contains(header, name)], ',')
               AS absent,
           CASE WHEN len(regexp_extract_all(text, '"')) % 2 = 1 OR is_long THEN 'malformed'
                WHEN header IS NULL THEN 'empty' WHEN absent <> '' THEN 'missing_column'
                WHEN is_bad THEN 'bad_value' ELSE 'ok' END AS status
    FROM texts LEFT JOIN headers USING (upload_id) LEFT JOIN (
        SELECT upload_id, count(*) AS n_records, bool_or(is_long) AS is_long, bool_or({_HAS_INVALID_VALUE}) AS is_bad,
               count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in LIFETIME_FEATURE_NAMES)}) AS n_incomplete
        FROM csv_records GROUP BY upload_id) USING (upload_id)),
accepted_records AS (
    SELECT upload_id, line_no, customer_id, {", ".join(f"{parse_finite_double(name)} AS {name}" for name in LIFETIME_FEATURE_NAMES)}, note
    FROM csv_records JOIN ledger USING (upload_id) WHERE status = 'ok')"""

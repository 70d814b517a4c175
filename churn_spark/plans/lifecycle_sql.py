"""DuckDB reference queries for the retention jobs."""

from churn_spark.plans import inputs_sql as sql

_WEEKS_WITH_ORDERS_CTE = "buying AS (SELECT * FROM customer_tx_weekly WHERE order_count > 0 AND week_end_date <= DATE '2025-08-24')"

SILENT_CUSTOMERS = sql.build_query(
    sql.CURRENT_SUMMARY,
    f"""SELECT company_id, customer_id, order_count, order_total,
               {sql.days("latest_tx_date", sql.AS_OF)} AS days_since_last_order,
               (SELECT max(week_end_date) FROM customer_tx_weekly w
                WHERE w.company_id = s.company_id AND w.customer_id = s.customer_id) AS last_week_end_date
        FROM current_summary s
        ANTI JOIN (SELECT * FROM customer_tx_weekly WHERE {sql.IN_WINDOW}) USING (company_id, customer_id)
        WHERE order_count > 0""",
)

WEEKS_UNTIL_CHURNED = sql.build_query(
    f"""recent AS (
        SELECT *, unnest(range((max_date - DATE '2025-06-01') // 7 + 2))::INT AS k FROM (
            SELECT *, max(week_end_date) OVER (PARTITION BY company_id, customer_id) AS max_date
            FROM customer_tx_weekly WHERE {sql.IN_WINDOW}))""",
    """outlook AS (
        SELECT company_id, customer_id, k,
               coalesce(sum(order_count) FILTER (week_end_date >= DATE '2025-06-01' + 7 * k), 0) < 2 AS few,
               coalesce(sum(order_total) FILTER (week_end_date >= DATE '2025-06-01' + 7 * k), 0) < 50 AS little
        FROM recent GROUP BY company_id, customer_id, k)""",
    """SELECT company_id, customer_id, min(k) AS weeks_left, DATE '2025-08-24' + 7 * min(k) AS churn_date,
              arg_min(CASE WHEN few AND little THEN 'both' WHEN few THEN 'orders' ELSE 'spend' END, k) AS reason
       FROM outlook WHERE few OR little GROUP BY company_id, customer_id""",
)

CHURN_TREND = sql.build_query(
    sql.WEEKLY_HISTORY,
    """SELECT company_id, as_of_date, count(churned) AS n_customers, count(*) FILTER (churned = 1) AS n_churned,
              avg(churned) AS churn_rate, count(*) FILTER (churned > was) AS n_newly_churned,
              count(*) FILTER (churned < was) AS n_recovered, count(*) FILTER (churned IS NULL) AS n_dropped
       FROM history
       FULL JOIN (SELECT company_id, customer_id, as_of_date + 7 AS as_of_date, churned AS was FROM history)
           USING (company_id, customer_id, as_of_date)
       WHERE as_of_date <= DATE '2025-08-24' GROUP BY ALL""",
)

CHURN_STATUS_HISTORY = sql.build_query(
    sql.WEEKLY_HISTORY,
    """SELECT company_id, customer_id, min(as_of_date) AS valid_from, max(as_of_date) AS valid_to, churned,
              valid_to = DATE '2025-08-24' AS is_current
       FROM (SELECT *, as_of_date - 7 * (row_number() OVER (
                 PARTITION BY company_id, customer_id, churned ORDER BY as_of_date))::INT AS run FROM history)
       GROUP BY company_id, customer_id, churned, run""",
)

COHORT_RETENTION = sql.build_query(
    _WEEKS_WITH_ORDERS_CTE,
    """cohorts AS (
        SELECT *, date_trunc('month', min(week_end_date) OVER (PARTITION BY company_id, customer_id))::DATE
                  AS cohort_month
        FROM buying)""",
    """SELECT company_id, cohort_month, date_diff('month', cohort_month, week_end_date)::INT AS months_since,
              cohort_size, count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention,
              sum(order_total)::DECIMAL(28,2) AS order_total
       FROM cohorts JOIN (SELECT company_id, cohort_month, count(DISTINCT customer_id) AS cohort_size
                          FROM cohorts GROUP BY ALL) USING (company_id, cohort_month)
       GROUP BY 1, 2, 3, 4""",
)

CHURN_SURVIVAL = sql.build_query(
    sql.CURRENT_SUMMARY,
    f"""tenures AS (
        SELECT company_id, {sql.days("latest_tx_date", sql.AS_OF)} > 90 AS churned,
               CASE WHEN churned THEN latest_tx_date ELSE {sql.AS_OF} END AS seen_until,
               ({sql.days("earliest_tx_date", "seen_until")} // 7)::INT AS tenure_weeks,
               count(*) OVER (PARTITION BY company_id ORDER BY tenure_weeks DESC) AS n_exposed
        FROM current_summary WHERE earliest_tx_date <= latest_tx_date AND latest_tx_date <= {sql.AS_OF})""",
    """SELECT *, product(1 - n_churned / n_exposed) OVER (PARTITION BY company_id ORDER BY tenure_weeks) AS survival
       FROM (SELECT company_id, tenure_weeks, n_exposed, count(*) FILTER (churned) AS n_churned,
                    count(*) FILTER (NOT churned) AS n_censored
             FROM tenures GROUP BY ALL)""",
)

WINBACK_EPISODES = sql.build_query(
    _WEEKS_WITH_ORDERS_CTE,
    """comebacks AS (
        SELECT company_id, customer_id, week_end_date AS returned_on,
               lag(week_end_date) OVER (PARTITION BY company_id, customer_id ORDER BY week_end_date) AS last_active
        FROM buying QUALIFY returned_on - last_active > 90)""",
    """SELECT company_id, customer_id, returned_on, last_active, (returned_on - last_active)::INT AS gap_days,
              sum(order_count)::BIGINT AS orders_after, sum(order_total)::DECIMAL(28,2) AS spend_after
       FROM comebacks JOIN buying USING (company_id, customer_id)
       WHERE week_end_date BETWEEN returned_on AND returned_on + 84 GROUP BY ALL""",
)

LAPSE_THRESHOLD_SWEEP = sql.build_query(
    sql.ORDER_TIMES,
    f"""SELECT company_id, limit_days, count(*) AS n_silences, count(*) FILTER (length > limit_days) AS n_lapses,
               count(next_ts) FILTER (length > limit_days) AS n_returns, n_returns / nullif(n_lapses, 0) AS return_rate
        FROM (SELECT *, {sql.days("tx_ts", f"coalesce(next_ts, {sql.AS_OF})")} AS length,
                     unnest([30, 60, 90, 120, 180]) AS limit_days FROM order_times)
        GROUP BY company_id, limit_days""",
)

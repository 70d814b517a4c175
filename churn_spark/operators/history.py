"""Point-in-time features and churn status.

A weekly row falls in thirteen Sundays' trailing windows but changes the sums only twice: when it enters and
when it leaves. These operators work on those deltas and explode to one row per Sunday last, if at all.
Window functions run per customer over rows pre-aggregated by date, so the date range bounds partition size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from churn_spark.domain import (
    CUSTOMER_KEY,
    LABEL,
    LIFETIME,
    WEEK_KEY,
    WEEKLY,
    WINDOW_DAYS,
    WINDOW_FEATURE_BY_MEASURE,
)
from churn_spark.functions.dates import week_end
from churn_spark.functions.windows import customer_window
from churn_spark.operators.features import (
    lifetime_feature_columns,
    measure_sum_exprs,
    cast_money_to_double,
    window_sum_exprs,
    with_lifetime_label,
    with_weekly_label,
)
from churn_spark.operators.rollups import as_summary_rows, summary_totals


def explode_weekly_dates(
    df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each row into one row per weekly ``as_of_date`` from ``start_date`` through ``end_date``."""
    epoch_days = when(
        start_date <= end_date,
        sequence(unix_date(start_date), unix_date(end_date), lit(7)),
    )
    exploded = df.withColumn("as_of_date", explode(epoch_days))
    return exploded.withColumn("as_of_date", date_from_unix_date("as_of_date"))


def _filter_window_range(
    weekly: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows in the trailing window of any Sunday from ``start_date`` through ``end_date``."""
    return weekly.filter(
        col("week_end_date").between(start_date - timedelta(days=WINDOW_DAYS), end_date)
    )


def _valid_to_date(window: WindowSpec, end_date: date) -> Column:
    """Return the Sunday before the partition's next ``valid_from``, or ``end_date`` if there is none."""
    next_valid_from = lead("valid_from").over(window.orderBy("valid_from"))
    return coalesce(date_sub(next_valid_from, 7), lit(end_date))


def _window_changes(weekly: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each customer's window sums and label, with a new period (``valid_from``) each Sunday they change.

    The label is null while the trailing window is empty.
    """
    sums_by_date = (
        _filter_window_range(weekly, start_date, end_date)
        .groupBy(*WEEK_KEY)
        .agg(*measure_sum_exprs())
    )
    row_date = col("week_end_date")
    is_entry = col("sign") == 1
    effective_date = when(
        is_entry, greatest(week_end(row_date), lit(start_date))
    ).otherwise(week_end(row_date + (WINDOW_DAYS + 1)))
    deltas = (
        sums_by_date.repartition(*CUSTOMER_KEY)
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("valid_from", effective_date)
        .filter(col("valid_from") <= end_date)
    )
    running_window = (
        customer_window()
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def trailing_sum(measure: str) -> Column:
        value = col(measure)
        n_non_null = F.sum(when(value.isNotNull(), col("sign"))).over(running_window)
        return when(
            n_non_null > 0,
            F.sum(when(is_entry, value).otherwise(-value)).over(running_window),
        )

    running_totals = deltas.select(
        *CUSTOMER_KEY,
        "valid_from",
        _valid_to_date(customer_window(), end_date).alias("valid_to"),
        (F.sum("sign").over(running_window) > 0).alias("is_present"),
        *[
            trailing_sum(measure).alias(feature)
            for measure, feature in WINDOW_FEATURE_BY_MEASURE.items()
        ],
    )
    # When several deltas fall on the same Sunday, only the last has a non-empty validity period.
    changes = with_weekly_label(
        running_totals.filter(col("valid_from") <= col("valid_to"))
    )
    return changes.withColumn(LABEL, when(col("is_present"), col(LABEL)))


def weekly_feature_history(
    weekly: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the weekly features and label per customer and Sunday (``as_of_date``) with a non-empty window."""
    periods = cast_money_to_double(
        _window_changes(weekly, start_date, end_date).filter("is_present")
    )
    snapshots = explode_weekly_dates(periods, col("valid_from"), col("valid_to"))
    return snapshots.select(*CUSTOMER_KEY, "as_of_date", *WEEKLY.features, LABEL)


def _status_changes(weekly: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each customer's label changes with the ``previous`` label. A null label means an empty window."""
    previous_label = lag(LABEL).over(customer_window().orderBy("valid_from"))
    changes = _window_changes(weekly, start_date, end_date).select(
        *CUSTOMER_KEY, "valid_from", LABEL, previous_label.alias("previous")
    )
    return changes.filter(~col(LABEL).eqNullSafe(col("previous")))


def build_status_periods(
    weekly: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build SCD Type 2 periods: one row per run of consecutive Sundays a customer is present with the same label."""
    valid_to = _valid_to_date(customer_window(), end_date).alias("valid_to")
    periods = _status_changes(weekly, start_date, end_date).select(
        *CUSTOMER_KEY, "valid_from", valid_to, LABEL
    )
    return periods.filter(col(LABEL).isNotNull())


def advance_status_periods(
    open_periods: DataFrame, weekly: DataFrame, sunday: date
) -> DataFrame:
    """Advance to ``sunday`` by extending or closing the previous Sunday's open periods and opening new ones."""
    sums = (
        _filter_window_range(weekly, sunday, sunday)
        .groupBy(*CUSTOMER_KEY)
        .agg(*window_sum_exprs())
    )
    current_labels = with_weekly_label(sums).select(
        *CUSTOMER_KEY, col(LABEL).alias("now")
    )
    is_unchanged = col(LABEL).eqNullSafe(col("now"))

    def build_period(valid_from: Column, valid_to: Column, label_col: str) -> Column:
        return struct(
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            col(label_col).alias(LABEL),
        )

    existing_period = build_period(
        col("valid_from"),
        when(is_unchanged, lit(sunday)).otherwise(col("valid_to")),
        LABEL,
    )
    new_period = when(~is_unchanged, build_period(lit(sunday), lit(sunday), "now"))
    periods = open_periods.join(current_labels, CUSTOMER_KEY, "full").select(
        *CUSTOMER_KEY, inline(array(existing_period, new_period))
    )
    return periods.filter(col(LABEL).isNotNull())


def churn_trend(weekly: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count present and churned customers, and week-over-week status transitions, per company and Sunday."""
    current_label = col(LABEL)
    previous_label = col("previous")
    transitions = {
        "n_newly_churned": (previous_label == 0) & (current_label == 1),
        "n_recovered": (previous_label == 1) & (current_label == 0),
        "n_dropped": current_label.isNull(),
    }
    net_changes = (
        _status_changes(weekly, start_date, end_date)
        .groupBy("company_id", "valid_from")
        .agg(
            (count(current_label) - count(previous_label)).alias("more_customers"),
            (count_if(current_label == 1) - count_if(previous_label == 1)).alias(
                "more_churned"
            ),
            *[
                count_if(condition).alias(name)
                for name, condition in transitions.items()
            ],
        )
    )
    running_window = Window.partitionBy("company_id").orderBy("valid_from")
    running_totals = net_changes.withColumns(
        {
            "n_customers": F.sum("more_customers").over(running_window),
            "n_churned": F.sum("more_churned").over(running_window),
            "valid_to": _valid_to_date(Window.partitionBy("company_id"), end_date),
        }
    )
    snapshots = explode_weekly_dates(running_totals, col("valid_from"), col("valid_to"))
    has_changes = col("as_of_date") == col("valid_from")
    return snapshots.select(
        "company_id",
        "as_of_date",
        "n_customers",
        "n_churned",
        try_divide("n_churned", "n_customers").alias("churn_rate"),
        *[
            when(has_changes, col(name)).otherwise(0).alias(name)
            for name in transitions
        ],
    ).filter((col("n_customers") > 0) | (col("n_dropped") > 0))


def lifetime_feature_history(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the lifetime features and label at the start of each month from ``start_date`` through ``end_date``.

    A snapshot includes only orders both placed and received before it. Each order is aggregated once, into
    the first snapshot that includes it, and the running totals are carried forward.
    """
    next_month = add_months(
        trunc(greatest("tx_ts", "received_at").cast("date"), "month"), 1
    )
    known_orders = orders.withColumn(
        "known_from", greatest(next_month, lit(start_date))
    ).filter(col("known_from") <= end_date)
    increments = (
        as_summary_rows(known_orders, "known_from")
        .groupBy(*CUSTOMER_KEY, "known_from")
        .agg(*summary_totals())
    )
    running_window = customer_window().orderBy("known_from")
    next_known_from = coalesce(
        lead("known_from").over(running_window), add_months(lit(end_date), 1)
    )
    summaries = increments.withColumns(
        {
            "earliest_tx_date": F.min("earliest_tx_date").over(running_window),
            "latest_tx_date": F.max("latest_tx_date").over(running_window),
            "order_count": F.sum("order_count").over(running_window),
            "order_total": F.sum("order_total").over(running_window).cast("double"),
            "n_months": months_between(next_known_from, col("known_from")).cast("int"),
        }
    )
    snapshots = summaries.withColumn(
        "month", explode(sequence(lit(0), col("n_months") - 1))
    ).withColumn("as_of_date", add_months("known_from", "month"))
    features = snapshots.withColumns(
        lifetime_feature_columns(col("as_of_date").cast("timestamp_ntz"))
    )
    return with_lifetime_label(
        features.select(*CUSTOMER_KEY, "as_of_date", *LIFETIME.features)
    )

"""Domain types and business constants shared by all jobs."""

from dataclasses import dataclass
from datetime import date

# customer_id is only unique within a company, so the key is composite.
CUSTOMER_KEY = ["company_id", "customer_id"]
WEEK_KEY = [*CUSTOMER_KEY, "week_end_date"]

LABEL = "churned"
FORWARD_LABEL = "churned_later"
PROBABILITY = "churn_probability"
PREDICTION = "churn_prediction"

# Default start date for customer histories.
HISTORY_START = date(2024, 1, 1)

# Lifetime churn rule: inactive for too long, or order rate too low.
MAX_IDLE_DAYS = 90
MIN_WEEKLY_ORDER_RATE = 0.1

# Weekly churn rule: too few orders or too little spend in the trailing window.
WINDOW_WEEKS = 12
WINDOW_DAYS = 7 * WINDOW_WEEKS
MIN_WINDOW_ORDERS = 2
MIN_WINDOW_SPEND = 50

# A customer is flagged when the predicted churn probability exceeds this threshold.
FLAG_THRESHOLD = 0.5
SEED = 42


@dataclass(frozen=True)
class ModelFamily:
    """A group of models that share the same ordered feature list.

    ``unique_key`` lists the columns that uniquely identify a record, or is None if duplicates are allowed.
    """

    name: str
    features: tuple[str, ...]
    unique_key: tuple[str, ...] | None = None


# Maps each measure in the weekly table to its trailing-window sum feature.
WINDOW_FEATURE_BY_MEASURE = {
    "order_count": "last12weeks_order_count",
    "order_total": "last12weeks_order_total",
    "discount_total": "last12weeks_discount_total",
    "loyalty_earned": "last12weeks_loyalty_earned",
}
MEASURES = list(WINDOW_FEATURE_BY_MEASURE)

LIFETIME = ModelFamily(
    "lifetime",
    (
        "days_since_last_order",
        "avg_order_count_weekly",
        "avg_order_count_monthly",
        "avg_order_total_weekly",
        "avg_order_total_monthly",
    ),
)
WEEKLY = ModelFamily(
    "weekly", tuple(WINDOW_FEATURE_BY_MEASURE.values()), unique_key=tuple(CUSTOMER_KEY)
)

# Feature display names used in reports and prompts.
FEATURE_DISPLAY_NAMES = {
    "days_since_last_order": "Days Since Last Order",
    "avg_order_count_weekly": "Average Weekly Order Count",
    "avg_order_count_monthly": "Average Monthly Order Count",
    "avg_order_total_weekly": "Average Weekly Order Total",
    "avg_order_total_monthly": "Average Monthly Order Total",
    "last12weeks_order_count": "Last 12 Weeks Order Count",
    "last12weeks_order_total": "Last 12 Weeks Order Total",
    "last12weeks_discount_total": "Last 12 Weeks Discount Total",
    "last12weeks_loyalty_earned": "Last 12 Weeks Loyalty Earned",
}

# Inclusive (min, max) bounds for manually entered lifetime features; None means unbounded.
FEATURE_INPUT_BOUNDS = {
    "days_since_last_order": (0, None),
    "avg_order_count_weekly": (0, None),
    "avg_order_count_monthly": (0, None),
    "avg_order_total_weekly": (0, 5000),
    "avg_order_total_monthly": (0, 20000),
}


@dataclass(frozen=True)
class FeatureImportance:
    """A feature and its global importance in a model."""

    feature: str
    importance: float

    @property
    def caption(self) -> str:
        return FEATURE_DISPLAY_NAMES.get(self.feature, self.feature)


class InsufficientDataError(ValueError):
    """Raised when the source is readable but has too little data for a meaningful result."""

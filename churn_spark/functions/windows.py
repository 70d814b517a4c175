"""Window specifications shared across operators."""

from pyspark.sql import Window, WindowSpec


def customer_window() -> WindowSpec:
    """Return a window partitioned by customer.

    ``customer_id`` comes first because Spark sorts fastest on the leading column, and ``company_id`` has many ties.
    """
    return Window.partitionBy("customer_id", "company_id")

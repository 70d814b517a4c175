"""Customer-churn analytics on Spark: roll-ups, features, models, scoring and retention reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's Python helpers by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

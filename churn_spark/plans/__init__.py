"""Jobs: functions of ``(spark, source, ...)`` that read the tables, apply operators and return a DataFrame.

Parameters shared across jobs:

``source``
    A directory with one ``<table>.parquet`` per input table, another job's ``output_dir``, or a JDBC URL.
``as_of``
    The reference timestamp for the run. Defaults to ``CHURN_AS_OF`` if set, otherwise the current local time.
``model_dir``
    The directory that models are loaded from (defaults to ``source``), or that a training job saves them to.
``output_dir``
    The root of the :class:`~churn_spark.sources.store.Store` that a job writes to. Defaults to a new
    directory under ``spark.checkpoint.dir``.
``max_train_rows``
    The maximum number of rows used to fit tree models. Larger inputs are downsampled by class with a fixed seed.
``service``
    The text service that generates retention advice. Defaults to the hosted model at
    ``spark.churn.advice.url``; if none is configured, a fallback message is returned instead.
``concurrency``
    The maximum number of concurrent requests to the service.

Each ``*_sql`` module contains DuckDB reference queries for the jobs in the corresponding module. The tests
compare job output against these queries.
"""

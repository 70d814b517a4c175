from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from churn_spark.llm.tables import Checkpoint


def test_checkpoint_counts_rows_and_is_compatible_with_mllib(spark):
    checkpoint = Checkpoint(
        spark.range(10).withColumn("is_high", col("id") > 5), marked="is_high"
    )
    assert (checkpoint.count, checkpoint.n_marked) == (10, 4)
    assert Checkpoint(checkpoint.rows.filter("false")).count == 0
    train_df = checkpoint.rows.select(
        array_to_vector(array("id")).alias("features"),
        col("is_high").cast("int").alias("label"),
    )
    predictions_df = LogisticRegression(maxIter=10).fit(train_df).transform(train_df)
    assert predictions_df.filter("prediction = label").count() == 10

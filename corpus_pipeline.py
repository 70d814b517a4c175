"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from churn_spark.llm.decontamination import decontaminate
from churn_spark.llm.jobs import NUM_SHARDS, SOURCE_WEIGHTS, read_quality_labels, read
from churn_spark.llm.minhash import MinHash
from churn_spark.llm.mixing import Mixture
from churn_spark.llm.near_duplicates import drop_near_duplicates
from churn_spark.llm.quality import fit_importance_model, resample
from churn_spark.llm.sharding import assign_shards
from churn_spark.llm.tables import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling. Drops null and blank texts; keeps all others if there are no labels."""
    return resample(
        docs, fit_importance_model(docs, read_quality_labels(spark, sf_dir))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate cluster. Rows with no words or a null ID are all kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def remove_test_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts and clean rows are all kept."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"), length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document IDs. Null counts as a source."""
    return Mixture(SOURCE_WEIGHTS).sample(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` based on its ID, and a unique ``slot`` within that shard."""
    return assign_shards(docs, "doc_id", NUM_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", remove_test_passages),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to the shared directory and reading it back."""
    docs = read(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = Table(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs

"""Corpus jobs that run each operator with its production settings on the full tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from churn_spark.llm.decontamination import with_contamination
from churn_spark.llm.kneser_ney import train_language_model, with_perplexity
from churn_spark.llm.languages import train_language_identifier, with_language
from churn_spark.llm.main_text import fit_token_weights, with_main_text
from churn_spark.llm.minhash import MinHash
from churn_spark.llm.mixing import Mixture
from churn_spark.llm.near_duplicates import cluster_near_duplicates
from churn_spark.llm.neighbour_graph import build_neighbour_graph
from churn_spark.llm.neighbour_search import find_nearest_neighbours
from churn_spark.llm.quality import fit_importance_model, with_importance
from churn_spark.llm.sharding import assign_shards, rendezvous_shard
from churn_spark.llm.substrings import remove_repeated_passages
from churn_spark.sources.tables import table_path

NUM_SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table_name))


def read_quality_labels(spark: SparkSession, source: str) -> DataFrame:
    return read(spark, source, "labels").select(
        "doc_id", (col("quality") == 1).alias("is_good")
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by cosine, excluding itself, of each embedding whose id is divisible by 50."""
    embeddings = read(spark, source, "embeddings")
    neighbours = find_nearest_neighbours(
        build_neighbour_graph(embeddings), embeddings.filter("vec_id % 50 = 0"), count=5
    )
    return neighbours.orderBy("query_id", "rank")


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, and compute its shard after scaling out to 17."""
    documents = read(spark, source, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(documents, "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", rendezvous_shard(col("doc_id"), NUM_SHARDS + 1)
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    documents = read(spark, source, "documents").withColumn(
        "held_out", _fold_id(3).eqNullSafe(1)
    )
    model = train_language_identifier(documents.filter("NOT held_out"))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return cluster_near_duplicates(
        read(spark, source, "documents"), MinHash(shingle_words=3, threshold=0.85)
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read(spark, source, "documents"), window_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_perplexity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding a tenth of them out of training."""
    documents = read(spark, source, "documents").withColumn(
        "held_out", _fold_id(10).eqNullSafe(0)
    )
    model = train_language_model(documents.filter("NOT held_out"), order=3)
    scored = with_perplexity(documents, model).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that fall in ten-word windows shared with benchmark items, and hash those item ids."""
    return with_contamination(
        read(spark, source, "documents"), read(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document, with weights cycling through 1, 2, 3 over the sources in name order."""
    mixed = Mixture(SOURCE_WEIGHTS).with_copies(read(spark, source, "documents"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies").alias("taken"),
        "copies",
    )


def quality_selection(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's importance weight, targeting text labelled as good, and whether resampling selects it."""
    documents = read(spark, source, "documents")
    weighted = with_importance(
        documents, fit_importance_model(documents, read_quality_labels(spark, source))
    )
    return weighted.select("doc_id", "n_features", "log_weight", "draw_rank", "kept")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on the pages that have an article or main element."""
    pages = read(spark, source, "pages")
    extracted = with_main_text(pages, fit_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


JOBS = (
    page_texts,
    document_languages,
    quality_selection,
    document_perplexity,
    near_duplicates,
    repeated_passages,
    benchmark_overlap,
    source_mixture,
    document_shards,
    similar_embeddings,
)

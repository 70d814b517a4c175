"""Two-stage language identification: predict the family, then the language within it using one-vs-one linear SVMs."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from churn_spark.llm.tables import (
    Table,
    quoted_col,
    deterministic_uniform,
    with_struct_fields,
)
from churn_spark.llm.words import (
    counts_to_offsets,
    iter_batch_slices,
    concat_text_bytes,
)
from churn_spark.session import run_in_parallel

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
FEATURE_BITS = 14

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else 0x20 for byte in range(256)
)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Augment each training text with passages of these character lengths so the model also handles short texts.
_PASSAGE_LENGTHS = (12, 25, 50, 100)


def _extract_features(texts: pa.Array, feature_bits: int) -> Iterator[np.ndarray]:
    """Yield matrices with one L2-normalised row per text: the square roots of its hashed byte 2-, 3- and 4-gram counts."""
    for batch_slice in iter_batch_slices(
        texts, max_bytes=1 << 17, max_rows=max(1, 1 << 18 >> feature_bits)
    ):
        data, offsets = concat_text_bytes(
            pc.binary_join_element_wise(pc.utf8_lower(texts[batch_slice]), "", "   ")
        )
        fourgrams = np.ndarray(
            offsets[-1], "<u4", data.translate(_LETTERS_ONLY), strides=(1,)
        ).copy()
        row_offsets = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint32) << feature_bits,
            np.diff(offsets),
        )
        # Windows that start in a text's padding would overlap the next text, so send them to an extra row that is dropped.
        row_offsets[offsets[1:, np.newaxis] - [1, 2, 3]] = (
            len(offsets) - 1 << feature_bits
        )
        flat_indices = np.concatenate(
            [
                row_offsets | (fourgrams >> shift) * _GOLDEN_RATIO >> 32 - feature_bits
                for shift in (16, 8, 0)
            ]
        )
        counts = (
            np.bincount(flat_indices, minlength=len(offsets) << feature_bits)
            .reshape(len(offsets), -1)[:-1]
            .astype(np.float32)
        )
        counts /= 3 * (np.diff(offsets)[:, np.newaxis] - 3).astype(np.float32)
        yield np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageIdModel:
    """Linear model whose ``weights`` hold one row per family, followed by one row per language pair in each family."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's language and confidence: the family probability times the winner's lowest pairwise probability."""
        scores = features @ self.weights.T
        family_scores = scores[:, : len(self.families)]
        margins = iter(scores.T[len(self.families) :])
        predicted_families = family_scores.argmax(axis=1)
        confidence = 1 / np.exp(
            family_scores - family_scores.max(axis=1, keepdims=True)
        ).sum(axis=1, dtype=float)
        languages = np.empty(len(features), object)
        for family_id, members in enumerate(self.families):
            rows = np.flatnonzero(predicted_families == family_id)
            votes = np.zeros((len(members), len(rows)))
            min_probability = np.ones((len(members), len(rows)))
            for pair in combinations(range(len(members)), 2):
                scaled_margin = np.tanh(next(margins)[rows]) / 2
                for member, probability in zip(
                    pair, (0.5 - scaled_margin, 0.5 + scaled_margin), strict=True
                ):
                    votes[member] += probability > 0.5
                    min_probability[member] = np.minimum(
                        min_probability[member], probability
                    )
            winners = (votes + min_probability).argmax(axis=0)
            languages[rows] = np.array(members, object)[winners]
            confidence[rows] *= min_probability[winners, np.arange(len(rows))]
        return languages, confidence


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _build_training_vectors(
    labelled: DataFrame, max_per_language: int, feature_bits: int
) -> DataFrame:
    """Build feature vectors for a capped sample of each language's texts and for short passages taken from them."""
    language_counts = Table(labelled.groupBy("lang").count(), "languages")
    if language_counts.count > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Downsample by hash first so the exact top-N window only sorts a few times the sample size.
    downsampled = labelled.join(language_counts.lookup, "lang").where(
        deterministic_uniform(col("text")) * col("count") < 3 * max_per_language
    )
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform(col("text")))
    )
    sample = (
        downsampled.select("lang", "text")
        .distinct()
        .withColumn("place", rank)
        .where(col("place") <= max_per_language)
    )
    passages = [
        col("text").substr(
            (deterministic_uniform(lit(length), col("text")) * F.length("text")).cast(
                "int"
            ),
            lit(length),
        )
        for length in _PASSAGE_LENGTHS
    ]
    texts = sample.select(
        "lang", explode(array("text", *passages)).alias("text")
    ).where(_has_letter(col("text")))
    vector_type = to_arrow_type(VectorUDT())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for matrix in _extract_features(batch["text"], feature_bits):
                rows, cols = np.nonzero(matrix)
                offsets = counts_to_offsets(np.bincount(rows, minlength=len(matrix)))
                indices_and_values = [
                    cols.astype(np.int32),
                    matrix[rows, cols].astype(float),
                ]
                type_and_size = [
                    np.zeros(len(matrix), np.int8),
                    np.full(len(matrix), 1 << feature_bits, np.int32),
                ]
                fields = [
                    *type_and_size,
                    *(
                        pa.ListArray.from_arrays(offsets, values)
                        for values in indices_and_values
                    ),
                ]
                vectors.append(
                    pa.StructArray.from_arrays(fields, vector_type.names).cast(
                        vector_type
                    )
                )
            yield pa.record_batch(
                {"lang": batch["lang"], "features": pa.concat_arrays(vectors)}
            )

    return texts.mapInArrow(
        vectorise, StructType().add("lang", "string").add("features", VectorUDT())
    )


def _fit_family_classifier(
    vectors: DataFrame, families: list[list[str]], feature_bits: int
) -> np.ndarray:
    if len(families) < 2:
        return np.zeros((len(families), 1 << feature_bits))
    family_ids = {
        language: family_id
        for family_id, members in enumerate(families)
        for language in members
    }
    label = map_from_arrays(lit(list(family_ids)), lit(list(family_ids.values())))[
        col("lang")
    ]
    softmax = LogisticRegression(
        family="multinomial",
        regParam=1e-5,
        maxIter=20,
        standardization=False,
        fitIntercept=False,
    )
    return softmax.fit(vectors.withColumn("label", label)).coefficientMatrix.toArray()


def _fit_pairwise_classifier(
    vectors: DataFrame, negative_lang: str, positive_lang: str
) -> np.ndarray:
    pair_vectors = vectors.where(
        col("lang").isin(negative_lang, positive_lang)
    ).withColumn("label", (col("lang") == positive_lang).cast("int"))
    svm = LinearSVC(
        regParam=1e-4, maxIter=20, standardization=False, fitIntercept=False
    )
    return svm.fit(pair_vectors).coefficients.toArray()[np.newaxis]


def train_language_identifier(
    documents: DataFrame,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    max_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    feature_bits: int = FEATURE_BITS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdModel:
    """Train a model on at most ``max_per_language`` distinct full texts per language, sampled by hash.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    text = make_valid_utf8(quoted_col(text_col).cast("string"))
    labelled = documents.select(
        quoted_col(lang_col).cast("string").alias("lang"), text.alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull() & _has_letter(col("text")))
    vectors = Table(
        _build_training_vectors(labelled, max_per_language, feature_bits),
        "language-vectors",
    )
    family_by_language = {
        language: family
        for family, members in families.items()
        for language in members.split()
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(vectors.rows.select("lang").distinct().collect()):
        languages_by_family[family_by_language.get(language, (language,))].append(
            language
        )
    groups = list(languages_by_family.values())

    def fit_classifier(pair: Sequence[str]) -> np.ndarray:
        return (
            _fit_pairwise_classifier(vectors.rows, *pair)
            if pair
            else _fit_family_classifier(vectors.rows, groups, feature_bits)
        )

    coefficients = run_in_parallel(
        documents.sparkSession,
        fit_classifier,
        [(), *(pair for group in groups for pair in combinations(group, 2))],
    )
    vectors.discard()
    return LanguageIdModel(groups, np.concatenate(coefficients).astype(np.float32))


def with_language(
    documents: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and its confidence ``score`` (0 to 1), predicted from the full text alone.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken by language code. No rows are dropped and there is no shuffle.
    """
    text = make_valid_utf8(quoted_col(text_col).cast("string"))
    feature_bits = model.weights.shape[1].bit_length() - 1

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, scores = map(
            np.concatenate,
            zip(
                *map(model.predict, _extract_features(texts, feature_bits)), strict=True
            ),
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    result = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.families:
        prediction = arrow_udf(predict_batch, "lang_pred string, score double")(
            coalesce(text, lit(""))
        )
        result = when(_has_letter(text), prediction).otherwise(result)
    return with_struct_fields(documents, result)

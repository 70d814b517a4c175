import random

from churn_spark.llm.languages import train_language_identifier, with_language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    extra_columns_preserved,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import create_df

LABELLED_TEXT_SCHEMA = "text string, lang string"
# Synthetic languages with real language codes. The first three form one family and share most of their syllables.
SYLLABLES = {
    "es": "la de ci ón",
    "pt": "la de ci ão",
    "it": "la de ci zz",
    "ru": "ЖИ да ть ов",
    "xx": "qu ux kk oq",
}


def generate_labelled_texts(
    seed: int, texts_per_language: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            " ".join(
                "".join(rng.choices(syllables.split(), k=2))
                for _ in range(rng.randrange(10, 40))
            ),
            language,
        )
        for language, syllables in SYLLABLES.items()
        for _ in range(texts_per_language)
    ]


def test_distinguishes_similar_languages_on_held_out_texts(spark):
    training_df = create_df(
        spark,
        LABELLED_TEXT_SCHEMA,
        [
            *generate_labelled_texts(0, 60) * 2,
            (None, "es"),
            ("123", "zz"),
            ("no label", None),
        ],
    )
    model = train_language_identifier(training_df, max_per_language=40, feature_bits=12)
    assert model.families == [["es", "it", "pt"], ["ru"], ["xx"]]
    misleading_prefix_row = ("quux " * 300 + "lade ãoci deão " * 20_000, "pt")
    predictions = with_language(
        create_df(
            spark,
            LABELLED_TEXT_SCHEMA,
            [*generate_labelled_texts(1, 40), misleading_prefix_row],
        ),
        model,
    ).collect()
    assert (
        sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(predictions)
        and predictions[-1].lang_pred == "pt"
    )

    edge_case_df = add_conflicting_columns(
        create_text_df(spark, [(None, text) for text in ["12 … €", *EDGE_CASE_TEXTS]]),
        "score",
    )
    predictions = with_language(edge_case_df, model).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions[4:]
    ) and extra_columns_preserved(predictions)


def test_single_language_and_empty_training_sets(spark):
    documents = create_text_df(spark, [(1, "word")])
    for training_rows, expected in [
        ([("text", "en")], ("en", 1.0)),
        ([], ("und", 0.0)),
    ]:
        model = train_language_identifier(
            create_df(spark, LABELLED_TEXT_SCHEMA, training_rows)
        )
        assert with_language(documents, model).first()[2:] == expected
        assert with_language(documents.limit(0), model).collect() == []

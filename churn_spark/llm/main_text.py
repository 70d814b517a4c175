"""Extract a page's main text as its maximum-scoring subsequence of tokens (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability ``p`` that each token class is in the content region.
A word then scores ``p`` and a tag ``ln p``, so words favour extending the region and tags penalise it.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from churn_spark.llm.markup import (
    Token,
    element_kind,
    find_main_landmark,
    tokenize,
    visible_text,
)
from churn_spark.llm.tables import Table, quoted_col

MAX_LABELLED_PAGES = 5000

# (token kind, context, position relative to article and main elements).
# The context is the kind of the enclosing block, "link", or "furniture" (boilerplate).
TokenClass = tuple[str, str, str]

# Prior probabilities, by context for words and by kind for tags.
_WORD_PRIORS = {"prose": 0.9, "layout": 0.3, "link": 0.05, "furniture": 0.01}
_TAG_PRIORS = {"inline": 0.95, "prose": 0.9, "box": 0.5, "layout": 0.05}
_LANDMARK_POSITIONS = ("inside", "edge", "unmarked")
_PRIOR_PSEUDOCOUNT = 5


def _get_prior(kind: str, context: str, position: str) -> float:
    if position != "unmarked":
        return 0.999 if position == "inside" else 0.001
    return (
        _WORD_PRIORS[context]
        if kind == "text" or context == "furniture"
        else _TAG_PRIORS[kind]
    )


def _get_token_context(token: Token) -> str:
    if token.place.is_furniture:
        return "furniture"
    return (
        "link"
        if token.place.is_link and token.words
        else element_kind(token.place.block)
    )


def _content_token_indices(tokens: list[Token]) -> list[int]:
    return [
        index
        for index, token in enumerate(tokens)
        if token.words and not token.place.is_furniture
    ]


def classify_tokens(tokens: list[Token]) -> list[TokenClass]:
    """Return each token's class, marking the content of every landmark (article or main element) as "inside".

    No landmark is preferred; the maximum-sum scan chooses between them. Tokens outside landmarks score as they
    would on a page without any, and moving between landmark and non-landmark content costs one "edge" tag.
    """
    positions = [
        "inside" if token.words and token.place.landmark else "unmarked"
        for token in tokens
    ]
    for prev_index, next_index in pairwise(_content_token_indices(tokens)):
        prev_landmark = tokens[prev_index].place.landmark
        next_landmark = tokens[next_index].place.landmark
        if prev_landmark and prev_landmark == next_landmark:
            positions[prev_index:next_index] = ["inside"] * (next_index - prev_index)
        elif bool(prev_landmark) != bool(next_landmark):
            positions[
                next(
                    index
                    for index in range(prev_index, next_index)
                    if tokens[index].kind != "text"
                )
            ] = "edge"
    return [
        (token.kind, _get_token_context(token), position)
        for token, position in zip(tokens, positions, strict=True)
    ]


def token_sizes(tokens: list[Token]) -> list[int]:
    """Return each token's score multiplier: the word count for text, and 1 per tag, with a boilerplate run as one tag."""
    sizes, in_boilerplate = [], False
    for token in tokens:
        sizes.append(
            token.words
            if token.kind == "text"
            else int(not (in_boilerplate and token.place.is_furniture))
        )
        in_boilerplate = token.place.is_furniture
    return sizes


def find_max_sum_region(scores: Sequence[float]) -> slice:
    """Find the maximum-sum subarray (Kadane's algorithm). Return the first on ties, or an empty slice if none is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_region


def extract_main_text(html: str | None, weights: Mapping[TokenClass, float]) -> str:
    tokens = tokenize(html)
    classes = classify_tokens(tokens)
    scores = [
        weights[token_class] * size
        for token_class, size in zip(classes, token_sizes(tokens), strict=True)
    ]
    return visible_text(tokens[find_max_sum_region(scores)])


def _find_labelled_region(tokens: list[Token], label_text: str | None) -> range:
    """Return the token range matching ``label_text``, or the main landmark's range if it is None; empty if not found."""
    content_indices = _content_token_indices(tokens)
    if label_text is None:
        landmark = find_main_landmark(tokens)
        matched = [
            index
            for index in content_indices
            if landmark and tokens[index].place.landmark == landmark
        ]
    else:
        fragments = ["".join(tokens[index].text.split()) for index in content_indices]
        target = "".join(label_text.split())
        start = "".join(fragments).find(target)
        matched = []
        for index, fragment in zip(
            content_indices if start >= 0 and target else (), fragments, strict=False
        ):
            matched += (
                [index] if start < len(fragment) and start + len(target) > 0 else []
            )
            start -= len(fragment)
    return range(matched[0], matched[-1] + 1) if matched else range(0)


def _count_token_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, text in zip(batch["html"], batch["text"], strict=True):
            tokens = tokenize(html.as_py())
            if not (region := _find_labelled_region(tokens, text.as_py())):
                continue
            sizes = token_sizes(tokens)
            for index, (kind, context, position) in enumerate(classify_tokens(tokens)):
                # Also count each token as "unmarked", so pages with landmarks train the weights for pages without them.
                for token_class in {
                    (kind, context, position),
                    (kind, context, "unmarked"),
                }:
                    total_counts[token_class] += sizes[index]
                    content_counts[token_class] += sizes[index] * (index in region)
    if total_counts:
        yield pa.record_batch(
            {
                "class": list(total_counts),
                "inside": [content_counts[key] for key in total_counts],
                "seen": list(total_counts.values()),
            }
        )


def fit_token_weights(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = MAX_LABELLED_PAGES,
    html_col: str = "html",
) -> dict[TokenClass, float]:
    """Fit the token class weights on at most ``max_pages`` distinct pages, sampled by hash.

    ``label_col`` holds a page's ground-truth main text. If it is null or not given, the page's article or main
    element is used as the label. Pages with neither, or that do not contain their label text, are ignored.
    Token classes that are never observed keep their prior.
    """
    label = quoted_col(label_col) if label_col else lit(None)
    labelled = pages.select(
        make_valid_utf8(quoted_col(html_col).cast("string")).alias("html"),
        label.cast("string").alias("text"),
    )
    labelled = labelled.filter(
        col("text").isNotNull()
        | col("html").rlike(r"(?i)<(article|main)\b|role=.?main")
    )
    keyed = labelled.withColumn("key", xxhash64("html", "text"))
    sampled_keys = Table(
        keyed.select("key").distinct().orderBy("key").limit(max_pages), "labelled-pages"
    )
    sample = keyed.join(sampled_keys.lookup, "key", "semi").distinct()
    counts = (
        sample.mapInArrow(
            _count_token_classes, "class array<string>, inside long, seen long"
        )
        .groupBy("class")
        .sum()
    )
    counts_by_class = {
        tuple(token_class): (content_count, total_count)
        for token_class, content_count, total_count in counts.collect()
    }
    sampled_keys.discard()
    weights = {}
    for token_class in product(
        ["text", *_TAG_PRIORS], _WORD_PRIORS, _LANDMARK_POSITIONS
    ):
        content_count, total_count = counts_by_class.get(token_class, (0, 0))
        probability = (
            content_count + _PRIOR_PSEUDOCOUNT * _get_prior(*token_class)
        ) / (total_count + _PRIOR_PSEUDOCOUNT)
        weights[token_class] = (
            probability if token_class[0] == "text" else math.log(probability)
        )
    return weights


def with_main_text(
    pages: DataFrame, weights: Mapping[TokenClass, float], html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the highest-scoring region of each full page, excluding any boilerplate inside it.

    Character references are decoded, and whitespace and block boundaries collapse to a single space. A null
    page, or one without content, gives an empty string. No rows are dropped and there is no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py(), weights) for page in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn(
        "text",
        arrow_udf(extract_batch, "string")(
            make_valid_utf8(quoted_col(html_col).cast("string"))
        ),
    )

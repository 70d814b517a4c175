"""Mix sources to target weights, using a sample balanced on each source's word and document counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from churn_spark.llm.cube import MAX_LANDING_UNITS, run_flight_phase, run_landing_phase
from churn_spark.llm.tables import (
    Table,
    quoted_col,
    flatten_struct,
    unique_column_name,
    with_lookup,
    with_row_numbers,
)
from churn_spark.llm.words import word_count

UNITS_PER_BLOCK = 2000

Weights = Mapping[str | None, float] | Sequence[float]

_UNIT_SCHEMA = "source struct<name: string>, unit struct<id: string, hash: long>, rows long, size long, chance double"


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not all(0 <= weight < np.inf for weight in values) or not any(values):
        raise ValueError("Source weights must be finite, not negative and not all zero")
    source_name = col("source.name")
    if isinstance(weights, Mapping):
        weights_by_name = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights_by_name)).cast("array<string>"),
            lit(list(weights_by_name.values())),
        )
        weight = when(source_name.isNull(), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, source_name)
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = with_row_numbers(sources, [source_name.isNull(), source_name], "place")
    return numbered.withColumn(
        "weight", get(lit(values), (col("place") % len(values)).cast("int"))
    ).drop("place")


def allocate_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count per source, proportional to ``weight`` and capped at ``max_repeats * source_size``.

    The excess from capped sources is redistributed to the others by weight until no source exceeds its cap.
    """
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _balance_block(units: pa.Table, seed: int) -> pa.Table:
    """Run the flight phase on a block of undecided units, then the landing phase if it is the source's only block."""
    hashes = units["unit"].combine_chunks().field("hash").to_numpy()
    units = units.take(np.argsort(hashes))
    row_counts = units["rows"].to_numpy()
    word_counts = units["size"].to_numpy()
    balancing_variables = np.column_stack(
        [row_counts, row_counts * word_counts]
    ).astype(float)
    rng = np.random.default_rng([seed, int(hashes.view(np.uint64).sum())])
    probabilities = run_flight_phase(
        units["chance"].to_numpy(), balancing_variables, rng, MAX_LANDING_UNITS
    )
    if units["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, balancing_variables, rng)
    return units.select(["source", "unit", "rows", "size"]).append_column(
        "chance", pa.array(probabilities)
    )


def _balanced_sample(units: DataFrame, seed: int, block_units: int) -> DataFrame:
    """Resolve each unit's inclusion probability (``chance``) to 0 or 1 using the cube method.

    Each source is hash-partitioned into blocks. The few units left undecided by a flight phase are regrouped
    into fewer blocks for the next one, so balance is relaxed in only one landing phase per source.
    """
    is_undecided = expr("chance > 0 AND chance < 1")
    decided = []
    while True:
        decided.append(units.filter(~is_undecided))
        block_counts = (
            units.filter(is_undecided)
            .groupBy("source")
            .agg(ceil(count("*") / block_units).alias("blocks"))
        )
        blocks = Table(block_counts, "blocks")
        if not blocks.count:
            return reduce(DataFrame.unionByName, decided)
        block_id = pmod(xxhash64("unit", lit(len(decided))), col("blocks"))
        by_block = (
            units.filter(is_undecided)
            .join(blocks.lookup, "source")
            .withColumn("block", block_id)
            .groupBy("source", "block")
        )
        units = Table(
            by_block.applyInArrow(
                lambda block: _balance_block(block, seed), _UNIT_SCHEMA
            ),
            "flight",
        ).rows


class Mixture:
    """Resample a corpus to target source weights, measured in whitespace-separated words.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence assigned
    round-robin to the sources sorted by name, nulls last. The total target is ``share`` times the corpus
    word count, and each source is capped at ``max_repeats`` times its own word count. All documents in a
    source have the same expected number of copies: the integer part is guaranteed, and the cube method
    selects which documents get one more.

    A null source is treated as its own source, null text counts as zero words, and a source with no words
    gets no copies. Duplicate rows are counted individually but sampled as one unit. The sample depends only
    on the rows and the seed, not on row order or partitioning. Empty input produces empty output.
    """

    def __init__(
        self,
        weights: Weights,
        share: float = 1.0,
        max_repeats: float = 3.0,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        block_units: int = UNITS_PER_BLOCK,
    ):
        if share < 0 or max_repeats < 0 or block_units < 4 * MAX_LANDING_UNITS:
            raise ValueError(
                f"share and max_repeats may not be negative, nor block_units under {4 * MAX_LANDING_UNITS}"
            )
        self._weights = weights
        self._share = share
        self._max_repeats = max_repeats
        self._seed, self._block_units = seed, block_units
        self._id, self._text, self._source = (
            quoted_col(name).cast("string") for name in (id_col, text_col, source_col)
        )

    @property
    def _unit(self) -> Column:
        content_hash = xxhash64(
            self._id, self._source.isNull(), self._source, self._text
        )
        return struct(self._id.alias("id"), content_hash.alias("hash"))

    def _plan(self, documents: DataFrame, plan_col: str) -> DataFrame:
        source = struct(self._source.alias("name")).alias("source")
        doc_sizes = documents.select(
            source, self._unit.alias("unit"), word_count(self._text).alias("size")
        )
        units = Table(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")), "units"
        ).rows
        source_sizes = Table(
            units.groupBy("source").agg(
                F.sum(expr("rows * size")).alias("source_size")
            ),
            "sources",
        ).rows
        targets = Table(
            allocate_source_targets(
                _with_source_weights(source_sizes, self._weights),
                self._share,
                self._max_repeats,
            ),
            "targets",
        )
        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        probabilities = units.join(targets.lookup, "source").select(
            "source", "unit", "rows", "size", (rate % 1).alias("chance")
        )
        sampled = _balanced_sample(probabilities, self._seed, self._block_units).join(
            targets.lookup, "source"
        )
        copies = (floor(rate) + col("chance")).cast("int").alias("copies")
        return sampled.select(
            "unit", struct("size", "source_size", "target", copies).alias(plan_col)
        )

    def _with_plan(self, documents: DataFrame, plan_col: str) -> DataFrame:
        return with_lookup(
            documents,
            self._unit,
            Table.built_by(lambda: self._plan(documents, plan_col), "mixture"),
        )

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add or replace the per-document ``size`` and ``copies`` and the per-source ``source_size`` and ``target``."""
        plan_col = unique_column_name(documents, "plan")
        return flatten_struct(self._with_plan(documents, plan_col), plan_col)

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return each input row, unchanged, once per sampled copy."""
        plan_col = unique_column_name(documents, "plan")
        copy_col = unique_column_name(documents, "copy")
        repeats = explode(array_repeat(lit(0), col(plan_col)["copies"]))
        return (
            self._with_plan(documents, plan_col)
            .withColumn(copy_col, repeats)
            .drop(plan_col, copy_col)
        )

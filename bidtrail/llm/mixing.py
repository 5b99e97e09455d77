"""Mix sources to target weights by upsampling and downsampling their documents. All processing runs in the JVM."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.llm.columns import (
    create_literal_df,
    make_unique_column_name,
    expand_struct,
    with_lookup_struct,
)
from bidtrail.operators.keyed import lookup_join
from bidtrail.operators.running import add_running_aggregates
from bidtrail.sources.scratch import ScratchSpace, materialize

_RANDOM_RANGE = 1 << 53


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    Attributes:
        weights: A mapping from source name to weight, where None is the null source and unlisted sources have
            weight 0; or a sequence of weights assigned round-robin to the sources in code point order, nulls last.
        share: The size of the mix, as a multiple of the size of the corpus.
        max_repeats: Cap on each source's target, as a multiple of its size. Any shortfall is redistributed to the
            other sources by weight; if they are capped too, the mix is smaller.
        seed: Seed for sampling the documents that get an extra copy.
        tolerance: A source is resampled if its sampled size deviates from its target by more than this fraction.
        attempts: Maximum sampling attempts per source before falling back to the closest. With 1, documents are
            sampled independently, and a source with a few dozen documents can miss its target by half.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    tolerance: float = 0.02
    attempts: int = 32

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_repeats, self.tolerance) < 0:
            raise ValueError(
                "a recipe needs weights, and no negative weight, share, max_repeats or tolerance"
            )
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    *,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the ``copies`` count that ``plan_mix`` computes."""
    copy_col = make_unique_column_name(docs, "copy")
    planned, plan_col = _with_plan(docs, config, size, source, key)
    repeats = F.explode(F.array_repeat(F.lit(True), F.col(plan_col)["copies"]))
    return planned.withColumn(copy_col, repeats).drop(plan_col, copy_col)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    *,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    A document gets floor(rate) copies, plus one if a hash of the seed and ``key``, scaled to [0, 1), is below the
    fractional part of the rate. The result is deterministic across reruns and task retries, regardless of partitioning.

    Each source's sample is then checked against its target and resampled with another hash if it is outside the
    tolerance. Sources with many documents pass on the first attempt. In small sources, resampling biases the
    selection probability of documents that are large enough to dominate the total.

    ``size`` is a document's token count; null counts as 0. A null source is treated like any other, and a source of
    size 0 has rate 0. Duplicate rows are each counted and share one sampling decision. Rows with a null key are
    hashed by size instead.
    """
    planned, plan_col = _with_plan(docs, config, size, source, key)
    return expand_struct(planned, F.col(plan_col)).drop(plan_col)


def compute_sampling_rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and ``rate`` to ``sizes``, which has one row per ``source`` with its ``source_size``.

    Uses water-filling: every uncapped source contributes the same amount per unit of weight, the water level. With
    sources sorted by the level at which they reach their cap, each gives a lower bound: the level that would result if
    only the preceding sources were capped. The level is the maximum bound, so no iteration is needed. The running sums
    are distributed across tasks, because sources may be as fine-grained as individual websites.
    """
    sources = materialize(_with_weight(sizes, config.weights), "weights")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    size = F.col("source_size")
    weight = F.col("weight")
    ordered = add_running_aggregates(
        sources.filter(weight > 0),
        [],
        [size / weight, "source"],
        sums={"size_before": size, "weight_before": weight},
    )
    remaining_budget = F.lit(total_size) * float(config.share) - F.col(
        "size_before"
    ) * float(config.max_repeats)
    level = (
        ordered.agg(
            F.max(remaining_budget / (F.lit(total_weight) - F.col("weight_before")))
        ).first()[0]
        or 0.0
    )
    target = F.least(size * float(config.max_repeats), weight * level)
    rate = F.zeroifnull(F.try_divide(target, size))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_weight(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = create_literal_df(
            sizes.sparkSession, weight_rows, "name string, weight double"
        )
        weighted = sizes.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
    else:
        sort_keys = [F.asc_nulls_last("source")]
        ranked = add_running_aggregates(
            materialize(sizes, "sizes"), [], sort_keys, sums={"position": F.lit(1)}
        )
        weighted = ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("position") % len(weights)]
        )
    # Cast to decimal so that sums do not depend on aggregation order.
    return weighted.select(
        "source",
        "source_size",
        F.zeroifnull("weight").cast("decimal(28,12)").alias("weight"),
    )


def _with_plan(
    docs: DataFrame, config: MixConfig, size: Column, source: str, key: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with the sampling plan added as a struct column, and the name of that column."""
    size = F.zeroifnull(size).cast("long")
    source_key = F.col(source).cast("string")
    doc_hash = F.xxhash64(F.lit(config.seed), key, F.when(F.col(key).isNull(), size))
    with ScratchSpace() as scratch:
        doc_hashes = scratch.materialize(
            docs.select(source_key, size, doc_hash).toDF("source", "size", "ticket"),
            "tickets",
        )
        sizes = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
        # Materialize the rates so Spark knows their size and can broadcast them if small, avoiding a shuffle of texts.
        rates = materialize(
            _select_sampling_attempt(
                compute_sampling_rates(sizes, config), doc_hashes, config
            ),
            "rates",
        )

    plan_col = make_unique_column_name(docs, "plan")
    source_plan = F.col(plan_col)
    copies = _sample_copy_count(source_plan["rate"], doc_hash, source_plan["attempt"])
    fields = [
        source_plan[field].alias(field) for field in ("source_size", "target", "rate")
    ]
    plan = F.struct(size.alias("size"), *fields, copies.alias("copies"))
    return (
        with_lookup_struct(docs, plan_col, source_key, rates, "source").withColumn(
            plan_col, plan
        ),
        plan_col,
    )


def _select_sampling_attempt(
    rates: DataFrame, doc_hashes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each source's first ``attempt`` within tolerance, or else the closest. Evaluates all attempts in one pass."""
    target = F.col("target")

    def clamped_error(attempt: int) -> Column:
        sampled_size = F.sum(
            F.col("size")
            * _sample_copy_count(F.col("rate"), F.col("ticket"), F.lit(attempt))
        )
        return F.greatest(
            F.abs(sampled_size - target), target * float(config.tolerance)
        )

    joined = lookup_join(doc_hashes, rates, ["source"], "inner", nulls_match=True)
    errors = joined.groupBy(rates.columns).agg(
        F.array(*map(clamped_error, range(1, config.attempts + 1))).alias("misses")
    )
    return errors.selectExpr(
        *rates.columns, "int(array_position(misses, array_min(misses))) AS attempt"
    )


def _sample_copy_count(rate: Column, doc_hash: Column, attempt: Column) -> Column:
    """Round ``rate`` stochastically: floor(rate), plus one with probability equal to its fractional part."""
    uniform = (
        F.pmod(F.xxhash64(doc_hash, attempt), F.lit(_RANDOM_RANGE)) / _RANDOM_RANGE
    )
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")

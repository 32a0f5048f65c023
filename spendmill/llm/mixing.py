"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), in Spark SQL functions.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is sampled without replacement, with the sample size in words fixed in advance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_key, text_or_empty
from spendmill.llm.prefix_sums import with_prefix_sum
from spendmill.llm.words import WORD_PATTERN
from spendmill.operators.joins import lookup
from spendmill.operators.ordering import with_global_row_number
from spendmill.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size_exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row in the mix. All sizes are word counts.

    A total of `budget` times the corpus size is allocated to sources by `weights` (`source`,
    `weight`). Each target is capped at `max_copies` times the source size, and the excess is
    redistributed by weight. Null is a valid source, and sources without a positive weight get a
    target of zero.

    A document's `inclusion` probability is proportional to its size raised to `size_exponent`,
    capped at 1. The default favors long documents, and 0 samples uniformly. Documents are never
    truncated, so a source may miss its target by up to half the size of its largest document.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (words), `copies`, `inclusion` and
    `doc_key` for every input row. Null and empty texts get only the guaranteed copies, and long
    texts are counted in full. Random draws are hashes of id, text and seed, so results are
    deterministic and ids may be null. Duplicate rows are all counted and are sampled consecutively.
    Other columns are ignored, and empty input produces empty output.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(doc_key(), _source_join_key(), word_count), "sizes"
    )
    words_by_size = doc_sizes.groupBy("pool", "size").agg(F.sum("size").alias("words"))
    words_by_size = materialize(words_by_size, "size-counts")
    sampling_weight = F.when(F.col("size") > 0, F.pow("size", size_exponent))

    targets = materialize(
        _compute_source_targets(words_by_size, weights, budget, max_copies), "targets"
    )
    sampling_plans = materialize(
        _with_inclusion_scale(targets, words_by_size, sampling_weight), "plans"
    )
    inclusion_prob = F.least(
        F.coalesce(F.col("scale") * sampling_weight, F.lit(0.0)), F.lit(1.0)
    )
    candidates = lookup(doc_sizes, sampling_plans, "pool").withColumn(
        "inclusion", inclusion_prob
    )

    copies = F.col("certain") + F.col("sampled").cast("long")
    return _pareto_sample(candidates, seed).select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "inclusion",
        "doc_key",
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    numbered = with_global_row_number(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("pool")


def _compute_source_targets(
    words_by_size: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, guaranteed copies (`certain`) and word `quota` to sample."""
    sources = words_by_size.groupBy("pool").agg(F.sum("words").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    cap = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    total = F.sum("source_size").over(Window.partitionBy()) * budget
    with_level = _with_water_filling_level(
        sources.join(positive_weights, "pool", "left"), [], weight, cap, total
    )

    target = F.least(F.coalesce(F.col("level") * weight, F.lit(0.0)), cap)
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    )
    quota = target - guaranteed_copies * F.col("source_size")
    allocation_cols = (
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        quota.alias("quota"),
    )
    return with_level.select("pool", "source_size", *allocation_cols)


def _with_inclusion_scale(
    targets: DataFrame, words_by_size: DataFrame, sampling_weight: Column
) -> DataFrame:
    """Add the `scale` at which probabilities `min(1, scale * sampling_weight)` yield the quota."""
    sizes = lookup(
        words_by_size.filter("size > 0"), targets.select("pool", "quota"), "pool"
    )
    words = F.col("words")
    with_level = _with_water_filling_level(
        sizes, ["pool"], words * sampling_weight, words, F.col("quota")
    )
    return targets.join(
        with_level.groupBy("pool").agg(F.max("level").alias("scale")), "pool", "left"
    )


def _with_water_filling_level(
    df: DataFrame, keys: Sequence[str], weight: Column, cap: Column, total: Column
) -> DataFrame:
    """Add the `level` at which `min(cap, level * weight)` sums to `total` over each group.

    Rows saturate in order of cap / weight. Each row gives a candidate level by assuming that only
    the preceding rows are saturated. Every candidate is a lower bound and one is exact, so the
    maximum is the solution. The windows run over one row per source, or per distinct size in a
    source, never over individual documents.
    """
    group_window = Window.partitionBy(*keys)
    saturation_level = F.try_divide(cap, weight)
    unsaturated_window = group_window.orderBy(saturation_level.desc_nulls_first())
    saturated_total = F.sum(cap).over(group_window) - F.sum(cap).over(
        unsaturated_window
    )
    candidates = df.withColumn(
        "level", (total - saturated_total) / F.sum(weight).over(unsaturated_window)
    )
    return candidates.withColumn("level", F.max("level").over(group_window))


def _pareto_sample(candidates: DataFrame, seed: int) -> DataFrame:
    """Flag the lowest-rank rows within the quota as `sampled`, plus one if it narrows the gap."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_key"), 12)
    uniform = (hash_bits + 0.5) / 2**52
    inclusion_prob = F.col("inclusion")
    rank = F.try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob)
    sort_keys = [F.asc_nulls_last("rank"), "doc_key"]
    ranked = with_prefix_sum(
        candidates.withColumn("rank", rank),
        ["pool"],
        sort_keys,
        F.col("size"),
        "before",
    )
    ranked = materialize(ranked, "ranked")

    is_eligible = inclusion_prob > 0
    within_quota = F.expr("before + size <= quota")
    over_quota = ranked.filter(is_eligible & ~within_quota).select(
        "pool", "size", "before", "quota"
    )
    gaps = over_quota.filter("before <= quota").selectExpr(
        "pool", "quota - before AS gap"
    )
    fill_candidates = lookup(over_quota, gaps, "pool", "inner").filter("size < 2 * gap")
    best_fit_offset = F.min_by(
        "before", F.expr("struct(abs(size - gap), before)")
    ).alias("closer")
    best_fits = materialize(
        fill_candidates.groupBy("pool").agg(best_fit_offset), "closers"
    )
    is_sampled = is_eligible & (within_quota | F.expr("before <=> closer"))
    return lookup(ranked, best_fits, "pool").withColumn("sampled", is_sampled)

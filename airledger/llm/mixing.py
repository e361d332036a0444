"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Among all sampling rates that give each source its target word count, this picks those closest, in relative
entropy, to sampling every document once. They have the form ``min(cap, exp(tilt * size))`` with one tilt per
source, and the tilts minimise a convex dual whose gradient is the sampled word count minus the target. Newton's
method solves for them using distributed aggregations. The rates are then rounded to integer copy counts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from airledger.llm.frames import (
    WHITESPACE_CHARS,
    stored,
    text_or_empty,
    temp_column_name,
)
from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch

_KEYS = ["doc_id", "source", "size"]
_NEWTON_STEPS = 200
# Histogram shape for finding each source's extra-copy cutoff. The cutoff bin is subdivided, and one sub-bin is sorted.
_BINS, _LEVELS = 256, 2


def word_count() -> Column:
    """Return the word count, the default document size. Null text counts as zero words."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``volume`` times the corpus size is split across sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed to the others.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``. Each
    source's sampled word count is within about half a document of its target, and the result is deterministic.

    A null source is treated like any other. Sources without a positive weight and documents of size 0 get
    no copies. Rows with the same id, source and size count as one document.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError("volume must not be negative, and max_copies must be positive")
    doc_sizes = stored(
        docs.select("doc_id", "source", _size(size).alias("size")).distinct()
    )
    with Scratch(docs.sparkSession) as scratch:
        # Documents with the same source and size share a rate, so the solver only needs their counts.
        size_counts = stored(doc_sizes.groupBy("source", "size").count(), scratch)
        targets = _compute_targets(size_counts, weights, volume, max_copies, scratch)
        tilts = stored(_solve_tilts(size_counts, targets, max_copies, scratch))
    doc_rates = join_groups(doc_sizes, tilts, ["source"]).withColumn(
        "rate", _rate(max_copies)
    )
    plan = _round_to_copies(doc_rates, seed).withColumn(
        "taken", col("copies") * col("size")
    )
    return plan.select(*_KEYS, "source_size", "target", "rate", "copies", "taken")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row once per copy that ``plan_mix`` assigns to its document."""
    size_col = temp_column_name()
    copies_col = temp_column_name()
    plan = plan_mix(docs, weights, volume, max_copies, size, seed).filter("copies > 0")
    copy_counts = stored(plan.select(*_KEYS, "copies")).toDF(
        "doc_id", "source", size_col, copies_col
    )
    with_copies = join_groups(
        docs.withColumn(size_col, _size(size)),
        copy_counts,
        ["doc_id", "source", size_col],
    )
    return with_copies.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(size_col, copies_col)


def _size(size: Column | None) -> Column:
    return word_count() if size is None else greatest(size.cast("long"), lit(0))


def _compute_targets(
    size_counts: DataFrame,
    weights: DataFrame,
    volume: float,
    cap: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute source targets by water-filling: raise the words per unit of weight until no more sources are capped."""
    source_sizes = size_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    with_weights = join_groups(
        source_sizes, source_weights, ["source"], "left"
    ).withColumn("weight", greatest("weight", lit(0.0)))
    sources = stored(with_weights, scratch)
    weight = col("weight")
    limit = cap * col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (words_per_weight * weight >= limit)
        capped_aggs = count_if(is_capped), F.sum(when(is_capped, limit).otherwise(0))
        totals = sources.agg(
            F.sum("source_size"), *capped_aggs, F.sum(when(~is_capped, weight))
        )
        total_size, n_capped, capped_size, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(words_per_weight * weight, limit.cast("double")).alias("target"),
            )
        words_per_weight = max(
            words_per_weight, (volume * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _rate(cap: int) -> Column:
    capped_rate = least(lit(float(cap)), exp(col("tilt") * col("size")))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, cap: int, scratch: Scratch
) -> DataFrame:
    """Append each source's ``tilt``. The dual's Hessian is diagonal, so all sources are updated at once.

    The tilt is bracketed by ``low`` and ``high``. A Newton step that would leave the bracket falls back to bisection.
    """
    tilt = col("tilt")
    target = col("target")
    ratio = try_divide("target", "source_size")
    # This would be the tilt if every document had one word; longer documents need a tilt closer to zero.
    tilt_bound = coalesce(log(ratio), lit(-math.inf))
    initial_tilt = (
        when(target <= 0, -math.inf).when(ratio >= cap, math.inf).otherwise(0.0)
    )
    bounds = {
        "low": least(tilt_bound, lit(0.0)),
        "high": greatest(tilt_bound, lit(0.0)),
    }
    state = targets.withColumns({"tilt": initial_tilt, **bounds})
    state_cols = state.columns

    expected_words = col("count") * col("size") * _rate(cap)
    slope = when(_rate(cap) < cap, expected_words * col("size"))
    residual = col("words") - target
    converged = F.abs(residual) <= greatest(lit(0.25), 1e-10 * target)
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(residual, col("slope"))
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(_NEWTON_STEPS):
        totals = join_groups(size_counts, state.select(state_cols), ["source"]).groupBy(
            state_cols
        )
        totals = totals.agg(
            F.sum(expected_words).alias("words"), F.sum(slope).alias("slope")
        )
        state = stored(
            totals.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
            ),
            scratch,
        )
        if state.filter("NOT solved").isEmpty():
            return state.select("source", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_NEWTON_STEPS} steps")


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Append ``copies``: the floor of the rate, plus one extra copy for as many documents as the target allows.

    Documents are ranked for the extra copy by Pareto sampling (Rosén, 1997), which selects each with a
    probability close to the fractional part of its rate. Cumulative sizes come from per-bin totals, so a large
    source is never fully sorted.
    """
    base_copies, size = floor("rate"), col("size")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *_KEYS), 12) + 0.5) / 2.0**52
    pareto_rank = when(
        fraction > 0,
        uniform
        * (1 - fraction)
        / (uniform * (1 - fraction) + fraction * (1 - uniform)),
    )
    ranked = doc_rates.withColumn("turn", pareto_rank)
    source_window = Window.partitionBy("source")

    def bin_at(level: int) -> Column:
        return floor(col("turn") * _BINS**level)

    # Find each source's cutoff bin, the last one with budget for extra copies, and the budget left at its start.
    remaining_budget = (F.max("target") - F.sum(base_copies * size)).alias("room")
    cutoff_bins = stored(
        doc_rates.groupBy("source").agg(lit(0).alias("last_bin"), remaining_budget)
    )
    for level in range(1, _LEVELS + 1):
        candidates = join_groups(ranked, cutoff_bins, ["source"]).filter(
            bin_at(level - 1) == col("last_bin")
        )
        bin_sizes = candidates.groupBy(
            "source", "room", bin_at(level).alias("bin")
        ).agg(F.sum(size).alias("size"))
        bin_budgets = bin_sizes.withColumn(
            "room",
            col("room") - (F.sum(size).over(source_window.orderBy("bin")) - size),
        )
        cutoff_aggs = F.max("bin").alias("last_bin"), F.min("room").alias("room")
        cutoff_bins = stored(
            bin_budgets.filter("room > 0").groupBy("source").agg(*cutoff_aggs)
        )

    with_cutoff = join_groups(ranked, cutoff_bins, ["source"], "left")
    in_cutoff_bin = coalesce(bin_at(_LEVELS) == col("last_bin"), lit(False))
    cumulative_midpoint = (
        F.sum(size).over(source_window.orderBy("turn", "doc_id", "size")) - size / 2
    )
    cutoff_docs = with_cutoff.filter(in_cutoff_bin).withColumn(
        "extra", cumulative_midpoint <= col("room")
    )
    other_docs = with_cutoff.filter(~in_cutoff_bin).withColumn(
        "extra", bin_at(_LEVELS) < col("last_bin")
    )
    return other_docs.union(cutoff_docs).withColumn(
        "copies", (base_copies + when(col("extra"), 1).otherwise(0)).cast("int")
    )

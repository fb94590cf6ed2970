"""Resample sources to target mixture weights by entropy balancing, using DataFrame operations only.

Among all sampling rates that give every source its target word count, entropy balancing picks those closest, in
relative entropy, to using each document once (Hainmueller, 2012). The rates have the form
``min(max_copies, exp(tilt * size))``, where a source's tilt is the Lagrange multiplier of its constraint. Newton's
method solves the convex dual for the tilts. Pareto order sampling (Rosén, 1997) then rounds the rates to copy counts.

The texts are scanned twice, and shuffled only if there are too many sources to broadcast one row for each.
Newton iterations read a histogram of sizes, in which a source of ``n`` words has at most ``sqrt(2 n) + 1`` rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverflow.llm.columns import AliasedFrame, word_count
from riverflow.llm.ordering import add_row_numbers, add_running_total
from riverflow.operators.relational import salted_join
from riverflow.runtime import materialise, materialise_with_metric

# Newton's method stops within this relative error of a target, or within half a word. Rounding covers the residual.
TOLERANCE = 1e-4
_ZERO_RATE_TILT = -1000.0
_RANDOM_BITS = 52


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    numbered, _ = add_row_numbers(sources, [F.asc_nulls_last("source")], "turn")
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(F.col("turn") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, its ``rate`` and ``copies``.

    A budget of ``volume`` times the total word count is split across sources in proportion to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources by weight. A source's sampled word count is within half a document of its
    target, or within ``TOLERANCE`` if that is larger. The result is deterministic given the rows and the seed.

    A null source is treated as a separate source. A source without a positive weight gets no copies. In other
    sources, a null or empty text has size 0 and gets one copy. Ids only seed the rounding and may be null or
    duplicated; rows with the same id, text and source all count, and are rounded together as one document.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    aliased = AliasedFrame(docs)
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), aliased[id_column], aliased[text_column]),
        64 - _RANDOM_BITS,
    )
    with_sizes = aliased.rows.withColumns(
        {
            "stratum": _source_join_key(aliased[source_column]),
            "size": word_count(aliased[text_column]),
            "draw": (bits + 0.5) / 2**_RANDOM_BITS,
        }
    )
    doc_sizes = materialise(with_sizes.select("stratum", "size", "draw"), "sizes")
    histogram = materialise(doc_sizes.groupBy("stratum", "size").count(), "histogram")
    sources = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, volume, max_copies),
        max_copies,
    )
    plan = materialise(
        sources.join(
            _compute_rounding_cutoffs(doc_sizes, sources, max_copies), "stratum", "left"
        ),
        "mix",
    )

    with_rates = salted_join(with_sizes, plan, ["stratum"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rounds_up = (_round_up_priority() < F.coalesce("cutoff", F.lit(math.inf))) | (
        _round_up_priority() == F.col("closer")
    )
    copies = (F.floor("rate") + F.when(rounds_up, 1).otherwise(0)).cast("int")
    return aliased.restore(
        with_rates,
        **{n: F.col(n) for n in ("size", "source_size", "target", "rate")},
        copies=copies,
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key for the source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    zero_weight_case = F.when(F.col("weight") == 0, 0.0)
    return zero_weight_case.when(
        exponent >= math.log(max_copies), float(max_copies)
    ).otherwise(F.exp(exponent))


def _round_up_priority() -> Column:
    """Return the odds ratio of a document's random draw to the fractional part of its rate.

    The result is null for integer rates. Documents with the lowest values are rounded up.
    """
    fraction = F.col("rate") - F.floor("rate")
    return F.try_divide(F.col("draw") * (1 - fraction), (1 - F.col("draw")) * fraction)


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, weight and target, by water-filling until no more sources reach their cap."""
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(
        _source_join_key(F.col("source")).alias("stratum")
    ).agg(_deterministic_sum(F.col("weight")).alias("weight"))
    sizes = histogram.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    sources, n_words = materialise_with_metric(
        sizes.join(source_weights, "stratum", "left").fillna({"weight": 0.0}),
        "sources",
        F.sum("source_size"),
    )
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            _deterministic_sum(F.when(is_capped, cap).otherwise(0.0)),
            _deterministic_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (volume * n_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(cap, words_per_weight * F.col("weight"))
            )
        words_per_weight = updated


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's ``tilt`` and ``owed``, its shortfall in words when every rate is rounded down.

    The gradient of the dual is the expected word count minus the target. The Hessian is diagonal, so all sources
    are updated at once. A Newton step that leaves the bracketing interval falls back to bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    rate = F.col("rate")
    words = F.col("size") * F.col("count")
    max_tilt = math.log(max_copies)
    initial = F.when(target >= F.col("source_size") * max_copies, max_tilt).when(
        target == 0, _ZERO_RATE_TILT
    )
    state = sources.withColumns(
        {
            "tilt": initial.otherwise(0.0),
            "low": F.lit(_ZERO_RATE_TILT),
            "high": F.lit(max_tilt),
        }
    )

    gradient = F.col("supplied") - target
    is_unconverged = F.abs(gradient) > F.greatest(TOLERANCE * target, F.lit(0.5))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, F.col("curvature"))
    next_tilt = (
        F.when(~is_unconverged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    while True:
        with_rates = histogram.join(state, "stratum").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        moments = with_rates.groupBy(*sources.columns, "tilt", "low", "high").agg(
            _deterministic_sum(rate * words).alias("supplied"),
            _deterministic_sum(
                F.when(rate < max_copies, rate * words * F.col("size"))
            ).alias("curvature"),
            F.sum(F.floor(rate) * words).alias("whole"),
        )
        state, n_unconverged = materialise_with_metric(
            moments.withColumns(
                {"is_open": is_unconverged, "tilt": next_tilt, "low": low, "high": high}
            ),
            "tilts",
            F.count_if("is_open"),
        )
        if not n_unconverged:
            return state.select(
                *sources.columns, "tilt", (target - F.col("whole")).alias("owed")
            )


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Compute the priority cutoff for each source where rounding every document up would exceed the target.

    All documents with a priority below ``cutoff`` fit within the shortfall. ``closer`` is the priority of the
    remaining document that best fills the leftover gap, or null if none would reduce the error.
    """
    with_rates = salted_join(doc_sizes, sources, ["stratum"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    candidates = with_rates.withColumn("priority", _round_up_priority()).filter(
        F.isnotnull("priority")
    )
    by_priority = candidates.groupBy("stratum", "owed", "priority").agg(
        F.sum("size").alias("words")
    )
    by_priority = add_running_total(
        by_priority, "stratum", "priority", "words", "ahead"
    )
    over_budget = by_priority.filter(F.col("ahead") + F.col("words") > F.col("owed"))
    # A source has far fewer distinct sizes than documents, and only the first document of each size can be chosen.
    first_per_size = over_budget.groupBy("stratum", "words").agg(
        F.min("priority").alias("priority"),
        F.max(F.col("owed") - F.col("ahead")).alias("left"),
    )
    first_per_size = first_per_size.withColumn(
        "left", F.max("left").over(Window.partitionBy("stratum"))
    )
    error = F.abs(F.col("words") - F.col("left"))
    best_fit_priority = F.min_by(
        "priority", F.when(error < F.col("left"), F.struct(error, "priority"))
    )
    return first_per_size.groupBy("stratum").agg(
        F.min("priority").alias("cutoff"), best_fit_priority.alias("closer")
    )

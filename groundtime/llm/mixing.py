"""Mix sources to target weights by weighted sampling without replacement, using only the DataFrame API.

Each source's target is filled with full epochs first. For the remainder, each document gets an exponential
sampling key scaled by its quality weight (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir",
2006), and documents are selected in key order until their cumulative size reaches the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from groundtime.functions.values import named
from groundtime.llm.frames import materialise
from groundtime.operators.lookup import LookupTable
from groundtime.operators.ordering import with_row_number

SourceWeights = Callable[[DataFrame], DataFrame]
"""A function that adds a ``weight`` column to a DataFrame with one row per ``source``."""

_QUALITY_RANGE = (1e-9, 1e9)
_CAPITAL_DIGIT_OR_SYMBOL = "[!#-&*+/-9<->@-`{-~]"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def prose_quality_weight(text: Column) -> Column:
    """Return a cheap quality weight in [0.05, 1] that decreases with the ratio of capitals, digits and symbols."""
    non_prose_ratio = try_divide(
        regexp_count(text, lit(_CAPITAL_DIGIT_OR_SYMBOL)), octet_length(text)
    )
    return greatest(1 - 4 * zeroifnull(non_prose_ratio), lit(0.05))


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. The ``None`` key matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return lambda sources: with_row_number(
        sources, [asc_nulls_last("source")], "rank"
    ).withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    size: Column,
    quality: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The budget, ``budget_share`` of the total size, is split across sources by weight. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight.
    Documents are never split, so a source misses its target by at most half a document. The random
    draw depends only on seed, id and size.

    Null is treated as a regular source. A null or negative size counts as 0, and such rows are never selected.
    Rows with a null, NaN or non-positive quality are sampled last. Rows with tied keys, such as duplicates,
    are selected or skipped together. Other columns pass through, except that the four output columns are
    overwritten. Empty input returns no rows. Rows are measured and materialised once, and are shuffled only if
    there are too many sources to broadcast.
    """
    min_quality, max_quality = _QUALITY_RANGE
    measured = docs.select(
        struct("*").alias("row"),
        struct(named(source_col).alias("source")).alias("group"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        least(
            greatest(nanvl(quality.cast("double"), lit(min_quality)), lit(min_quality)),
            lit(max_quality),
        ).alias("quality"),
    )
    sample_hash = xxhash64(lit(seed), col("row")[id_col], "size")
    sample_key = -log((shiftrightunsigned(sample_hash, 12) + 0.5) / 2**52) / col(
        "quality"
    )
    keyed = materialise(measured.withColumn("key", sample_key))

    doc_stats = keyed.drop("row")
    source_stats = doc_stats.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("n_docs"),
        avg("quality").alias("mean_quality"),
    )
    sources = materialise(
        weights(materialise(source_stats).withColumn("source", col("group.source")))
    )
    sources = materialise(_with_targets(sources, budget_share, max_epochs))
    source_plans = LookupTable.of(
        sources.join(_find_cutoff_keys(doc_stats, sources), "group", "left"), "group"
    )

    lookup_cols = {
        name: name for name in ("source_size", "target", "epochs", "last_key")
    }
    planned = source_plans.attach(keyed, col("group"), lookup_cols, ["key"])
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    passthrough_cols = docs.drop("size", "source_size", "target", "copies").columns
    return planned.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of a :func:`plan_mix` result ``copies`` times, adding a zero-based ``epoch``.

    An existing ``epoch`` column is overwritten, and ``source_size``, ``target`` and ``copies`` are dropped.
    """
    epochs = explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1)))
    return plan.withColumn("epoch", epochs).drop("source_size", "target", "copies")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, its number of full ``epochs`` and the ``remainder`` left to sample.

    Uses water-filling: the allocation per unit of weight is raised until no additional source reaches its cap.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_epochs)
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = size_per_weight * weight > cap
        sum_exprs = [
            size,
            is_capped.cast("long"),
            when(is_capped, cap),
            when(~is_capped, weight),
        ]
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            *(zeroifnull(F.sum(expr)) for expr in sum_exprs)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (budget_share * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped
    target = least(size_per_weight * weight, cap)
    epochs = zeroifnull(floor(try_divide(target, size)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )


def _find_cutoff_keys(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's ``last_key``, the key at which the cumulative size is closest to its remainder.

    The keys of ``n`` documents are bucketed into about ``sqrt(n)`` ranges. Prefix sums are computed over the
    bucket totals, and then over the documents of the single bucket in which the remainder is reached.
    """
    lookup_cols = {name: name for name in ("n_docs", "mean_quality", "remainder")}
    doc_stats = (
        LookupTable.of(sources, "group")
        .attach(doc_stats, col("group"), lookup_cols, ["key"])
        .filter("size > 0")
    )
    quantile = -expm1(-col("key") * col("mean_quality"))
    doc_stats = doc_stats.withColumn("range", floor(quantile * sqrt("n_docs")))

    size = col("size")
    remainder = col("remainder")
    buckets = doc_stats.groupBy("group", "remainder", "range").agg(
        F.sum(size).alias("size"), F.max("key").alias("key")
    )
    buckets = materialise(
        buckets.withColumn(
            "before",
            F.sum(size).over(Window.partitionBy("group").orderBy("range")) - size,
        )
    )
    selected_buckets = buckets.filter(col("before") + size <= remainder)
    boundary_buckets = buckets.filter(
        (col("before") < remainder) & (remainder < col("before") + size)
    )

    boundary_docs = doc_stats.join(
        boundary_buckets.select("group", "range", "before"), ["group", "range"]
    )
    boundary_docs = boundary_docs.groupBy("group", "remainder", "before", "key").agg(
        F.sum(size).alias("size")
    )
    midpoint = (
        col("before")
        + F.sum(size).over(Window.partitionBy("group").orderBy("key"))
        - size / 2
    )
    selected_docs = boundary_docs.withColumn("middle", midpoint).filter(
        col("middle") <= remainder
    )
    selected_keys = selected_buckets.select("group", "key").union(
        selected_docs.select("group", "key")
    )
    return selected_keys.groupBy("group").agg(F.max("key").alias("last_key"))

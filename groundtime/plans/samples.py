"""Jobs that profile, filter, split and shuffle the labelled turnarounds."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from groundtime.ml.preparation import LABEL, SPLIT, TARGET
from groundtime.operators import columns, percentiles, rows, shuffling
from groundtime.operators.shuffling import DEFAULT_SEED
from groundtime.session import run_concurrently, create_small_dataframe
from groundtime.sources.catalog import MODEL_TEST, MODEL_TRAIN, ROW_ID, read_all

IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"

# Valid values per categorical column, plus 9999 (unlimited visibility). No callsign is allowed.
ALLOWED_VALUES: Mapping[str, Collection] = {
    "flight_type": ("Domestic", "International"),
    "haul_type": ("Short Haul", "Long Haul"),
    "cloud_quant_layer_0": ("FEW", "SCT", "BKN", "OVC"),
    "base_viz_m": (9999,),
    "callsign": (),
}


def read_splits_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the train and test tables, keyed by split name."""
    return dict(
        zip(("train", "test"), read_all(spark, data_dir, MODEL_TRAIN, MODEL_TEST))
    )


def read_combined_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test tables, with a ``split`` column."""
    return columns.union_with_source_label(read_splits_by_name(spark, data_dir), SPLIT)


def trim_target_outliers(splits: DataFrame, trim_pct: float | None = 1) -> DataFrame:
    """Trim ``trim_pct`` percent from each tail of the target distribution. If None, drop only unlabelled rows."""
    if trim_pct is None:
        return rows.drop_null_rows(splits, [TARGET])
    return percentiles.trim_percentiles(splits, TARGET, trim_pct)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and non-null count, and whether it meets the 35% and 80% completeness thresholds."""
    profiles = {
        split: columns.profile_columns(df)
        for split, df in read_splits_by_name(spark, data_dir).items()
    }
    threshold_exprs = (
        f"n_filled >= n_rows * {percent} DIV 100 AS kept_at_{percent}"
        for percent in (35, 80)
    )
    return columns.union_with_source_label(profiles, SPLIT).selectExpr(
        "*", "n_filled = 0 AS is_empty", *threshold_exprs
    )


def target_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (0, 1, 25, 50, 75, 99, 100),
) -> DataFrame:
    """Compute exact percentiles of turnaround time over the combined train and test splits."""
    values = percentiles.exact_percentiles(
        read_combined_splits(spark, data_dir), TARGET, percents
    )
    return create_small_dataframe(
        spark, zip(percents, values), "pct int, value_s double"
    )


def approx_target_percentiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate the trimming bounds and quartiles of turnaround time in a single pass."""
    labelled_df = rows.drop_null_rows(read_combined_splits(spark, data_dir), [TARGET])
    summary_df = labelled_df.agg(
        count("*").alias("n_values"),
        percentiles.approx_percentiles(TARGET, percents).alias("at"),
    )
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(percents))).alias("index", "pct")
    )
    return exploded_df.selectExpr("pct", "n_values", "`at`[index] AS value_s")


def trim_target(
    spark: SparkSession, data_dir: str, *, trim_pct: float = 1
) -> DataFrame:
    """Trim turnaround time outliers from both tails of the combined train and test splits."""
    return trim_target_outliers(read_combined_splits(spark, data_dir), trim_pct).select(
        SPLIT, ROW_ID, col(TARGET).alias(LABEL)
    )


def filter_target(
    spark: SparkSession, data_dir: str, *, above_s: float = 900, below_s: float = 8000
) -> DataFrame:
    """Filter both splits to turnaround times strictly between ``above_s`` and ``below_s``."""
    above_min_df = rows.filter_target(
        read_combined_splits(spark, data_dir), TARGET, ">", above_s
    )
    in_range_df = rows.filter_target(above_min_df, TARGET, "<", below_s)
    return rows.select_subset(
        in_range_df, [SPLIT, ROW_ID, "mode_s_hex", "callsign", TARGET]
    )


def slice_train(
    spark: SparkSession, data_dir: str, *, limit_s: float = 8000
) -> DataFrame:
    """Tag each labelled training row as ``short`` (at most ``limit_s``) or ``long`` (above it)."""
    train_df = MODEL_TRAIN.read(spark, data_dir)
    slices = {
        side: rows.slice_target(train_df, TARGET, op, limit_s)
        for side, op in (("short", "<"), ("long", ">"))
    }
    return columns.union_with_source_label(slices, "side").select(
        ROW_ID, "side", "mode_s_hex", "callsign", TARGET
    )


def mask_values(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed: Mapping[str, Collection] = ALLOWED_VALUES,
) -> DataFrame:
    """Set training values to null if they are not in their column's allowlist. No rows are dropped."""
    return columns.mask_isin(
        MODEL_TRAIN.read(spark, data_dir).select(ROW_ID, *allowed),
        allowed,
        keep=[ROW_ID],
    )


def split_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    fit_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the training table into fit and validation sets of exact sizes."""
    return with_validation_split(
        MODEL_TRAIN.read(spark, data_dir).select(ROW_ID), fit_share, seed
    )


def with_validation_split(
    df: DataFrame, fit_share: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``subset`` column: ``fit`` for exactly ``fit_share`` of the rows and ``validation`` for the rest."""
    return shuffling.split_exact(
        df, [ROW_ID], "subset", ("fit", "validation"), share=fit_share, seed=seed
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = 32,
    drop_last: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the trimmed rows to batches, shuffling the train split and preserving the order of the test split."""
    trimmed_df = trim_target(spark, data_dir).select(SPLIT, ROW_ID)

    def batch_split(split_filter: str) -> DataFrame:
        options = {
            "shuffle": split_filter == IS_TRAIN,
            "drop_last": drop_last,
            "seed": seed,
        }
        return shuffling.assign_batches(
            trimmed_df.filter(split_filter), [ROW_ID], batch_size, **options
        )

    batched_dfs = run_concurrently(
        spark, lambda: batch_split(IS_TRAIN), lambda: batch_split(IS_TEST)
    )
    return columns.union_all(batched_dfs).select(SPLIT, "batch_no", "slot", ROW_ID)


def permute_column(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "load_pct",
    shown: Sequence[str] = ("seats",),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Permute one feature across all test rows, leaving the ``shown`` columns unchanged."""
    test_df = MODEL_TEST.read(spark, data_dir).select(ROW_ID, *shown, column)
    return shuffling.permute_column(test_df, column, ROW_ID, seed=seed)


def permute_within_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "load_pct",
    group: str = "haul_type",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Permute one feature within each group of test rows. Groups may be arbitrarily large."""
    test_df = MODEL_TEST.read(spark, data_dir).select(ROW_ID, group, column)
    return shuffling.permute_column(test_df, column, ROW_ID, within=[group], seed=seed)

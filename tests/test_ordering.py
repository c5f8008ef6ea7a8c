"""Tests for row numbering, percentiles, splits and permutations."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from groundtime.operators import percentiles, shuffling
from groundtime.operators.ordering import with_row_number
from groundtime.plans import (
    cleaning,
    cleaning_sql,
    datasets,
    datasets_sql,
    features,
    samples,
    samples_sql,
)
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows, to_sorted_rows, run_sql


def rank_correlation(a: pd.Series, b: pd.Series) -> float:
    return a.rank().corr(b.rank())


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, groups):
    rng = random.Random(0)
    group_keys = ["hot"] * 6 + ["a", "", None]
    rows = [
        (rng.choice(group_keys), rng.choice([0, 0, 0, rng.randrange(50)]), i)
        for i in range(800)
    ]
    numbered_df = with_row_number(
        create_small_dataframe(spark, rows, "g string, x int, id int"),
        ["x", "id"],
        "n",
        partition_by=groups,
    )
    expected_numbers = (
        sum(other[1:] < row[1:] for other in rows if not groups or other[0] == row[0])
        for row in rows
    )
    assert_rows(numbered_df, [(*row, n) for row, n in zip(rows, expected_numbers)])


def test_exact_percentiles_after_many_refinements(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "BINS_PER_PASS", 200)
    rng = np.random.default_rng(0)
    columns = {
        "clumped": np.r_[1e9 + rng.normal(size=998) * 1e-5, -1.7e308, 1.7e308],
        "tied": rng.choice([-0.0, 0.0, -3.0, 5e-324], 1000),
        "gappy": np.where(rng.random(1000) < 0.3, np.nan, -rng.lognormal(0, 9, 1000)),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "empty", lit(None).cast("double")
    )
    percents = [0, 1, 37.5, 50, 99, 100]
    actual = percentiles.OrderStatistics(df, df.columns).percentiles(percents)
    assert actual.pop("empty") == [None] * 6
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.nanpercentile(values, percents), rel=1e-14, abs=0
        )


def test_infinite_values_sort_first_and_last(spark):
    df = create_small_dataframe(
        spark, zip([-math.inf, 1.0, 2.0, 4.0, math.inf]), "x double"
    )
    assert percentiles.exact_percentiles(df, "x", [0, 62.5, 100]) == [
        -math.inf,
        3.0,
        math.inf,
    ]


@pytest.mark.parametrize(
    ("values", "kept"), [(range(1, 102), range(2, 100)), ([5] * 9, []), ([None], [])]
)
def test_trim_percentiles_trims_upper_tail_first(spark, values, kept):
    assert_rows(
        percentiles.trim_percentiles(
            create_small_dataframe(spark, zip(values), "x int"), "x", 1
        ),
        zip(kept),
    )


@pytest.mark.parametrize(
    ("n", "share", "first"), [(0, 0.8, 0), (1, 0.8, 0), (7, 1, 7), (3001, 0.8, 2400)]
)
def test_split_has_exact_sizes(spark, monkeypatch, n, share, first):
    monkeypatch.setattr(shuffling, "MAX_BITS_PER_PASS", 4)
    split_df = shuffling.split_exact(
        spark.range(n), ["id"], "side", ("a", "b"), share=share
    )
    assert (split_df.where("side = 'a'").count(), split_df.count()) == (first, n)


def test_split_is_unbiased_and_depends_only_on_seed(spark, small_tables):
    split_df = samples.split_exact(spark, small_tables)
    split_pdf = split_df.toPandas()
    validation_pdf = split_pdf[split_pdf.subset == "validation"]
    assert len(split_pdf) - len(validation_pdf) == len(split_pdf) * 4 // 5
    assert 0.4 < (validation_pdf.row_id < split_pdf.row_id.median()).mean() < 0.6
    reordered_df = (
        split_df.select("row_id").repartition(5).sortWithinPartitions(desc("row_id"))
    )
    assert_rows(samples.with_validation_split(reordered_df), split_df)
    assert to_sorted_rows(
        samples.with_validation_split(reordered_df, seed=1)
    ) != to_sorted_rows(split_df)


def test_train_and_test_sets_cover_merged_rows_and_are_readable_separately(
    spark, tiny_tables, tmp_path
):
    split_df = datasets.create_train_test(spark, tiny_tables, output_dir=str(tmp_path))
    assert_matches_sql(
        split_df.drop("split"), datasets_sql.MERGED_TURNAROUNDS, tiny_tables
    )
    n_train, n_test = (
        len(pd.read_parquet(tmp_path / f"train_test/split={name}"))
        for name in ("train", "test")
    )
    assert (n_train, n_train + n_test) == (split_df.count() * 4 // 5, split_df.count())


def test_batches_are_full_shuffled_for_train_and_ordered_for_test(spark, odd_tables):
    trimmed_pdf = run_sql(samples_sql.TRIMMED_TARGETS, odd_tables).to_pandas()
    batches_pdf = (
        samples.assign_batches(spark, odd_tables)
        .toPandas()
        .sort_values(["batch_no", "slot"])
    )
    for split, split_pdf in batches_pdf.groupby("split"):
        row_ids = sorted(trimmed_pdf[trimmed_pdf.split == split].row_id)
        positions = split_pdf.batch_no * 32 + split_pdf.slot
        assert list(positions) == list(range(len(row_ids) // 32 * 32))
        if split == "test":
            assert list(split_pdf.row_id) == row_ids[: len(split_pdf)]
        else:
            assert split_pdf.row_id.is_unique and set(split_pdf.row_id) <= set(row_ids)
            assert abs(rank_correlation(positions, split_pdf.row_id)) < 0.1


def test_last_partial_batch_can_be_kept(spark):
    batches_df = shuffling.assign_batches(spark.range(70), ["id"], 32, shuffle=False)
    assert_rows(batches_df.groupBy("batch_no").count(), [(0, 32), (1, 32), (2, 6)])


@pytest.mark.parametrize("job", [samples.permute_column, samples.permute_within_groups])
def test_permutation_uses_each_source_row_once(spark, odd_tables, many_partitions, job):
    permuted_pdf = job(spark, odd_tables).toPandas().set_index("row_id", drop=False)
    source_pdf = permuted_pdf.loc[permuted_pdf.donor_row_id]
    assert sorted(permuted_pdf.donor_row_id) == sorted(
        pd.read_parquet(f"{odd_tables}/model_test.parquet").row_id
    )
    np.testing.assert_array_equal(permuted_pdf.shuffled_load_pct, source_pdf.load_pct)
    assert (permuted_pdf.row_id == permuted_pdf.donor_row_id).mean() < 0.05
    assert abs(rank_correlation(permuted_pdf.row_id, permuted_pdf.donor_row_id)) < 0.2
    if "haul_type" in permuted_pdf:
        assert list(permuted_pdf.haul_type) == list(source_pdf.haul_type)


def test_permutations_are_uniform_and_independent_of_partitioning(spark):
    def permute(df):
        return shuffling.with_permuted_columns(
            df, ["id"], {"donor": "id"}, repeats=1200
        )

    permuted_df = permute(spark.range(3))
    counts = (
        permuted_df.toPandas()
        .sort_values("id")
        .groupby("repeat")
        .donor.agg(tuple)
        .value_counts()
    )
    assert len(counts) == 6 and counts.between(150, 250).all()
    assert_rows(permute(spark.range(2, -1, -1, 1)), permuted_df)


def _within_rank_error(values: np.ndarray, estimate: float, quantile: float) -> bool:
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_approx_percentiles_are_within_error_bound(spark, odd_tables):
    labelled_pdf = run_sql(samples_sql.LABELLED_ROWS, odd_tables).to_pandas()
    estimates = samples.approx_target_percentiles(spark, odd_tables).collect()
    assert [(row.pct, row.n_values) for row in estimates] == [
        (pct, len(labelled_pdf)) for pct in (1, 25, 50, 75, 99)
    ]
    assert all(
        _within_rank_error(labelled_pdf.turnaroundtime_s, row.value_s, row.pct / 100)
        for row in estimates
    )

    scaler_params = features.approx_robust_scaler(spark, odd_tables).collect()
    assert {row.column_name for row in scaler_params} == {
        *samples_sql.MEASURES,
        "turnaroundtime_s",
    }
    for name, q1, centre, q3, divisor in scaler_params:
        values = labelled_pdf[labelled_pdf.split == "train"][name].fillna(0)
        assert all(
            _within_rank_error(values, *pair)
            for pair in ((q1, 0.25), (centre, 0.5), (q3, 0.75))
        )
        assert divisor == (q3 - q1 or 1)


def test_approx_distinct_key_counts_are_within_tolerance(spark, odd_tables):
    exact_pdf = (
        run_sql(cleaning_sql.DISTINCT_KEYS, odd_tables)
        .to_pandas()
        .set_index("period")
        .sort_index()
    )
    approx_pdf = (
        cleaning.approx_distinct_keys(spark, odd_tables)
        .toPandas()
        .set_index("period")
        .sort_index()
    )
    assert approx_pdf.n_messages.equals(exact_pdf.n_messages)
    assert ((approx_pdf - exact_pdf).abs() <= np.maximum(0.05 * exact_pdf, 2)).all(
        axis=None
    )

"""Tests for the row filter, column selection, null handling and lookup join operators."""

import math

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from groundtime.operators import columns, lookup, rows
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows


@pytest.fixture
def numbers(spark):
    return create_small_dataframe(
        spark, enumerate([0.0, 49.9, 50.0, 51.0, None, math.nan]), "id int, x double"
    )


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_filters_handle_boundary_and_missing_values(numbers):
    assert collect_ids(rows.drop_at_or_above(numbers, "x", 50)) == [0, 1, 4, 5]
    assert collect_ids(rows.drop_zero_signal(numbers, "x")) == [1, 2, 3, 4, 5]
    assert collect_ids(rows.keep_all_null(numbers, ["x"])) == [4, 5]
    assert collect_ids(rows.drop_null_rows(numbers, ["x"])) == [0, 1, 2, 3]
    assert collect_ids(rows.filter_duration(numbers, "x", 0, 50)) == [0, 1, 2]
    assert [collect_ids(rows.filter_target(numbers, "x", op, 50)) for op in "<>"] == [
        [0, 1],
        [3],
    ]
    assert [collect_ids(rows.slice_target(numbers, "x", op, 50)) for op in "<>"] == [
        [0, 1, 2],
        [3],
    ]
    assert_rows(rows.select_subset(numbers, ["id"], where="x = 50"), [(2,)])


@pytest.mark.parametrize("choose", [rows.filter_target, rows.slice_target])
def test_rejects_unsupported_comparison_operator(numbers, choose):
    with pytest.raises(ValueError, match="operator"):
        choose(numbers, "x", "<=", 50)


def test_unknown_column_raises_unless_strict_is_disabled(numbers):
    with pytest.raises(ValueError, match="y"):
        columns.drop_columns(numbers, ["y"])
    with pytest.raises(ValueError, match="y"):
        columns.rename_columns(numbers, {"y": "z"})
    assert columns.drop_columns(numbers, ["x", "y"], strict=False).columns == ["id"]


def test_drops_sparse_and_empty_columns(spark):
    values = [
        (1.0 if i < 3 else None, 1.0 if i < 2 else math.nan, None) for i in range(10)
    ]
    df = create_small_dataframe(
        spark, values, "`three.filled` double, two double, none string"
    )
    assert columns.drop_sparse_columns(df, 0.35).columns == ["three.filled"]
    assert columns.drop_empty_columns(df).columns == ["three.filled", "two"]
    assert columns.fraction_to_row_count(180, 0.35) == 63


def test_fills_missing_values_by_column_type(spark):
    df = create_small_dataframe(
        spark, [(None, None, math.nan)], "label string, n int, x double"
    )
    assert_rows(columns.fill_missing(df), [("Unknown", 0, 0.0)])


def test_mask_isin_matches_values_by_column_type(spark):
    df = create_small_dataframe(
        spark, [(1, "a", 7.0), (2, "7", 8.0)], "id int, label string, x double"
    )
    assert_rows(
        columns.mask_isin(df, ["a", 7], keep=["id"]), [(1, "a", 7.0), (2, None, None)]
    )


def test_deduplicate_keeps_first_row_per_key_even_with_null_values(spark):
    df = create_small_dataframe(
        spark,
        [("a", 2, 5.0), ("a", 1, None), (None, 0, 1.0)],
        "key string, seq int, x double",
    )
    assert_rows(rows.deduplicate_by_key(df, ["key"], ["seq"]), [("a", 1, None)])


@pytest.mark.parametrize(
    "limit", [lookup.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_broadcast_and_salted_lookups_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 2)
    values_by_key = {"hot": 1, "": 2, "rare": 3, "unused": 4}
    keys = ["hot"] * 60 + [None] * 30 + ["", "rare", "missing"]
    lookup_table = lookup.LookupTable.of(
        create_small_dataframe(spark, values_by_key.items(), "key string, value int"),
        "key",
    )
    joined_df = lookup_table.attach(
        create_small_dataframe(spark, enumerate(keys), "id int, k string"),
        col("k"),
        {"v": "value"},
        ["id"],
    )
    assert_rows(
        joined_df,
        [(row_id, key, values_by_key.get(key)) for row_id, key in enumerate(keys)],
    )


def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    lookup_table = lookup.LookupTable.of(
        create_small_dataframe(spark, [(0, "hot")], "key bigint, value string"), "key"
    )
    joined_df = lookup_table.attach(
        spark.range(3000), expr("id DIV 3000"), {"value": "value"}, ["id"]
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("value").alias("n")).collect()
    )
    assert (
        sum(row.n for row in partition_counts) == 3000
        and max(row.n for row in partition_counts) < 1500
    )

"""Tests for inserts into the persistent ADS-B turnaround table: which rows are added and how many are scanned."""

from groundtime.plans import stores, turnarounds_sql
from groundtime.session import create_small_dataframe
from groundtime.sources.changelog import KeyedTable
from tests.helpers import assert_matches_sql, assert_rows, measured

SCHEMA = (
    "hex_code string, turnaround bigint, start_time bigint, end_time bigint, run_no int"
)
ROWS_PER_DAY = 200


def make_turnarounds_df(spark, first_day, last_day, run_no):
    df = spark.range(
        first_day * ROWS_PER_DAY, (last_day + 1) * ROWS_PER_DAY, numPartitions=2
    )
    df = df.selectExpr(
        "hex(id % 7) AS hex_code",
        "900L AS turnaround",
        f"id * {86_400 // ROWS_PER_DAY} start_time",
    )
    return df.selectExpr("*", "start_time + 900 AS end_time", f"{run_no} AS run_no")


def test_rows_scanned_per_insert_do_not_grow_with_table_history(spark, tmp_path):
    rows_read = []
    for n_days in (30, 365):
        store = stores.open_transponder_store(spark, str(tmp_path / str(n_days)))
        store.insert_new(make_turnarounds_df(spark, 380 - n_days, 379, 1))
        with measured(spark) as metrics:
            inserted_df = store.insert_new(make_turnarounds_df(spark, 379, 380, 2))
        assert_rows(inserted_df, make_turnarounds_df(spark, 380, 380, 2))
        assert store.read().count() == (n_days + 1) * ROWS_PER_DAY
        rows_read.append(sum(metrics.read))
    assert rows_read[0] == rows_read[1] < 30 * ROWS_PER_DAY


def test_insert_accepts_late_rows_and_skips_duplicate_and_null_keys(spark, tmp_path):
    store = stores.open_transponder_store(spark, str(tmp_path))
    year_s = 365 * 86_400
    existing_rows = [("A", 900, -5, 895, 1), ("A", 900, year_s, year_s + 900, 1)]
    store.insert_new(create_small_dataframe(spark, existing_rows, SCHEMA))
    new_rows = [("B", 900, -5, 895, 2)]
    ignored_rows = [
        ("A", 990, -5, 985, 2),
        ("A", 990, year_s, 0, 2),
        ("B", 990, -5, 985, 2),
        (None, 9, 1, 9, 2),
    ]
    assert_rows(
        store.insert_new(
            create_small_dataframe(
                spark,
                [*ignored_rows, *new_rows, *new_rows, ("C", 9, None, 9, 2)],
                SCHEMA,
            )
        ),
        new_rows,
    )
    assert_rows(store.insert_new(create_small_dataframe(spark, [], SCHEMA)), [])
    assert_rows(store.read(), existing_rows + new_rows)


def test_insert_deduplicates_against_rows_written_before_time_partitioning(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["hex_code", "start_time"]).insert_new(
        make_turnarounds_df(spark, 50, 51, 1)
    )
    store = stores.open_transponder_store(spark, str(tmp_path))
    assert_rows(
        store.insert_new(make_turnarounds_df(spark, 51, 52, 2)),
        make_turnarounds_df(spark, 52, 52, 2),
    )


def test_add_to_adsb_store_is_idempotent(spark, tiny_tables, tmp_path):
    inserted_df = stores.add_to_adsb_store(spark, tiny_tables, str(tmp_path))
    assert_matches_sql(
        inserted_df.filter("run_no = 1").drop("run_no"),
        turnarounds_sql.ADSB_TURNAROUNDS,
        tiny_tables,
    )
    assert_rows(stores.add_to_adsb_store(spark, tiny_tables, str(tmp_path)), [])

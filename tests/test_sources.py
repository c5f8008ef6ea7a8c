"""Tests for reading and writing files. All file contents, including malformed lines, are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from groundtime.plans import cleaning, flights, turnarounds, turnarounds_sql
from groundtime.session import create_small_dataframe
from groundtime.sources import changelog
from groundtime.sources.catalog import CSV_HEADER_NAMES, MODEL_TRAIN, RADAR_PLOTS
from groundtime.sources.csv_tables import read_exported_csv, scan_csv, write_csv
from groundtime.sources.deliveries import scan_csv_dir
from groundtime.sources.stages import save_stage
from tests.helpers import assert_matches_sql, assert_rows, write_rows


def test_files_are_unioned_by_name_and_malformed_lines_quarantined(spark, tmp_path):
    input_dir = tmp_path / "feature_files"
    input_dir.mkdir()
    (input_dir / "jan +1%.csv").write_bytes(
        b"\r\n,stand,pax,tug_no\r\n0,007,12,T1\r\n,stand,pax,tug_no\r\n1,NA\r\n"
    )
    (input_dir / "feb.csv").write_text(
        'pax,remark\n3,"tow, then ""push"""\n4,"cut of\n5,a,b\n'
    )
    df = cleaning.load_monthly_features(
        spark, str(tmp_path), output_dir=str(tmp_path / "out")
    )
    assert_rows(
        df.select("file_name", "stand", "pax", "remark"),
        [
            ("jan +1%.csv", "007", 12.0, None),
            ("jan +1%.csv", None, None, None),
            ("feb.csv", None, 3.0, 'tow, then "push"'),
        ],
    )
    assert "tug_no" not in df.columns
    assert list(pd.read_parquet(tmp_path / "out/monthly_features").tug_no.dropna()) == [
        "T1"
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/monthly_features")).drop(
            "line_text"
        ),
        [
            ("jan +1%.csv", "bad_number"),
            ("feb.csv", "unclosed_quote"),
            ("feb.csv", "too_many_fields"),
        ],
    )


def test_header_applies_to_all_partitions_of_a_file(spark, tmp_path):
    long_text = 'a,"' * 20_000
    lines = [
        "n,text",
        *(f"{n},x" for n in range(3000)),
        '3000,"' + long_text.replace('"', '""') + '"',
    ]
    (tmp_path / "one.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = scan_csv_dir(
            spark, str(tmp_path / "one.csv"), "text string, n int"
        ).accepted
        assert_rows(
            df,
            [*(("one.csv", "x", n) for n in range(3000)), ("one.csv", long_text, 3000)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_headerless_files_are_quarantined_and_add_no_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("stand,pax\n007,12\n")
    (tmp_path / "other names.csv").write_text("tug_no\nT1\n")
    for i in range(3):
        (tmp_path / f"bare{i}.csv").write_text(f"{i}1,{i}2\n{i}3,{i}4\n")
    batch = scan_csv_dir(
        spark, str(tmp_path), "stand string, pax double", max_columns=3
    )
    assert_rows(
        batch.accepted,
        [("good.csv", "007", 12.0, None), ("other names.csv", None, None, "T1")],
    )
    assert_rows(batch.rejected.select("reason"), [("no_header",)] * 6)
    with pytest.raises(ValueError, match="max_columns"):
        scan_csv_dir(spark, str(tmp_path), "stand string, pax double", max_columns=2)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_multiline_csv_is_parsed_across_partitions(spark, tmp_path, line_end):
    texts = ["plain", 'a "b",\n\nc', '"\n"', "x\r\ny", "long,\n" * 700, " pad ", "\\"]
    rows = [(i, texts[i % 7]) for i in range(40)]
    pd.DataFrame(rows, columns=["n", "route"]).to_csv(
        tmp_path / "plans.csv", index=False, lineterminator=line_end
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        assert (
            scan_csv(
                spark,
                str(tmp_path / "plans.csv"),
                "n int, route string",
                multi_line=True,
            ).collect()
            == rows
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_column_types_are_declared_or_inferred(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text("address,speed,note\n300E17,1.5,x\n000058,NA,2\n")
    assert_rows(
        scan_csv(spark, str(path), "address string"),
        [("300E17", 1.5, "x"), ("000058", None, "2")],
    )
    with pytest.raises(PySparkException, match="note"):
        scan_csv(spark, str(path), "note double").collect()


def test_raw_csv_input_produces_same_turnarounds_as_parquet(
    spark, tiny_tables, tmp_path
):
    headers = {name: header for header, name in CSV_HEADER_NAMES.items()}
    for name in ("adsb_messages", "radar_plots", "model_train"):
        pdf = (
            pd.read_parquet(f"{tiny_tables}/{name}.parquet")
            .sort_values("row_id")
            .drop(columns="row_id")
        )
        pdf.rename(columns=headers).to_csv(tmp_path / f"{name}.csv")
    assert_matches_sql(
        turnarounds.turnarounds(spark, str(tmp_path)),
        turnarounds_sql.TURNAROUNDS,
        tiny_tables,
    )
    assert {("flight_class", "string"), ("seats", "double")} <= set(
        MODEL_TRAIN.read(spark, str(tmp_path)).dtypes
    )


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    preserved = ["a,b", '"', '""x', " pad ", "line\nbreak", "cr\rlf\r\n", "\\", '\\"']
    preserved += ["#1", "007", "\t", "ЖУК\U0001d400", "\0"]
    read_as_null = ["", "NA", "null", None]
    rows = [
        (text, row_id, 0.1 * row_id + 1e-17)
        for row_id, text in enumerate(preserved + read_as_null)
    ]
    path = str(tmp_path / "export.csv")
    write_csv(spark.range(5), path)
    write_csv(
        create_small_dataframe(spark, rows, "text string, id bigint, x double"),
        path,
        index="id",
    )
    loaded_rows = read_exported_csv(spark, path).orderBy("id").collect()
    assert loaded_rows == [
        (row_id, text if text in preserved else None, x) for text, row_id, x in rows
    ]


def test_saved_plan_features_load_without_inputs(spark, tiny_tables, tmp_path):
    plans_df = flights.plan_features(
        spark, tiny_tables, output_dir=str(tmp_path), country_prefix=""
    )
    loaded_df = flights.resume_plan_features(
        spark, "nowhere", saved_path=str(tmp_path / "plan_features.csv")
    )
    assert_rows(
        loaded_df.select("row_id", "flight_type"),
        plans_df.select("row_id", "flight_type"),
    )
    assert (
        plans_df.where("flight_type = 'Domestic' AND dest NOT LIKE 'EG%'").count() > 0
    )


@pytest.mark.parametrize(
    "read",
    [
        scan_csv,
        read_exported_csv,
        RADAR_PLOTS.read,
        RADAR_PLOTS.stream,
        cleaning.ingest_radar_csv,
    ],
    ids=lambda read: read.__name__,
)
def test_missing_path_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "missing"))


def test_missing_required_column_raises(spark, tmp_path):
    write_rows(
        tmp_path / "radar_plots.parquet",
        [],
        "row_id bigint, mode_s_hex string, datetime_utc string",
    )
    with pytest.raises(ValueError, match="climb_rate_calc"):
        cleaning.clean_radar(spark, str(tmp_path))


@pytest.mark.parametrize("write", [save_stage, write_csv])
def test_unrelated_files_are_never_overwritten(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cleaning_quarantines_rejects_and_saves_no_empty_columns(
    spark, odd_tables, tmp_path
):
    cleaned_df = cleaning.clean_weather(spark, odd_tables, output_dir=str(tmp_path))
    assert set(cleaned_df.columns) - set(
        pd.read_parquet(tmp_path / "clean_weather")
    ) == {"snow_depth_cm"}
    assert set(pd.read_parquet(tmp_path / "quarantine/weather_reports").reason) == {
        "bad_time",
        "bad_visibility",
    }
    cleaning.clean_radar(spark, odd_tables, output_dir=str(tmp_path))
    assert "2021-02-29 10:00:00" in set(
        pd.read_parquet(tmp_path / "quarantine/radar_plots").datetime_utc
    )


def test_keyed_table_stays_consistent_after_compaction_and_incomplete_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "COMMITS_PER_DIGEST", 2)
    schema = "key string, value int"
    table = changelog.KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert_rows(table.read(), [])
    table.insert_new(
        create_small_dataframe(spark, [("a", 1), ("b", 1), ("c", None)], schema)
    )
    table.insert_new(create_small_dataframe(spark, [("a", 2), ("d", 2)], schema))
    table.replace(
        table.read().where("key < 'd'"),
        create_small_dataframe(spark, [("a", 3), ("c", None)], schema),
    )
    rows_at_commit_3 = [("a", 3), ("c", None), ("d", 2)]
    assert sorted(pd.read_parquet(tmp_path / "commit-0000000003").change) == [
        "delete",
        "update",
    ]

    table.replace(table.read(), create_small_dataframe(spark, [], schema))
    assert_rows(table.read(), [])
    for incomplete_dir in ("digest-0000000004", "commit-0000000004"):
        (tmp_path / incomplete_dir / "_SUCCESS").unlink()
    assert_rows(table.read(), rows_at_commit_3)

    table.insert_new(create_small_dataframe(spark, [("b", 4)], schema))
    assert_rows(table.read(), [*rows_at_commit_3, ("b", 4)])
    assert all("digest-0000000004" in name for name in table.read().inputFiles())

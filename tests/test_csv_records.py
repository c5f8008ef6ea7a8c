"""Test multiline CSV parsing against Python's ``csv``. All file contents, including stray quotes, are synthetic."""

import csv
import gzip
import io
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from groundtime.functions.values import MISSING_TOKENS
from groundtime.operators import lookup
from groundtime.plans import cleaning
from groundtime.sources.csv_records import is_line_delimited, read_table
from groundtime.sources.csv_tables import scan_csv
from groundtime.sources.quote_states import QuoteRuns, ParsedRecords
from tests.helpers import assert_rows, configured, measured

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_records(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def ends_inside(text):
    return reference_records(f"{text}\nend")[-1] != ["end"]


def random_text(seed, n_tokens, tokens):
    text = "".join(random.Random(seed).choices(tokens, k=n_tokens))
    return f'{text}x"' if ends_inside(text) else text


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.text('""",a\n\r', max_size=14))
def test_quote_state_matches_python_csv_from_either_initial_state(text):
    states = [
        QuoteRuns(f"{text}\n".encode()).enclosed(np.array(len(text)), in_quotes)
        for in_quotes in (False, True)
    ]
    assert states == [ends_inside(text), ends_inside(f'"open\n{text}')]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.text('""",a\n\r', max_size=14).filter(lambda text: not ends_inside(text)))
def test_fields_of_complete_records_match_python_csv(text):
    values, offsets, field_counts = ParsedRecords.parse(f"{text}\n".encode())
    actual = [
        values.slice(*span).to_pylist()
        for span in zip(offsets, field_counts, strict=True)
    ]
    assert actual == reference_records(text)


@pytest.mark.parametrize(
    "split_bytes, batch_rows", [(61, 10_000), (130, 3), (1 << 27, 10_000)]
)
def test_records_match_python_csv_at_any_split_size(
    spark, tmp_path, split_bytes, batch_rows
):
    mixed_tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "a",
        "é ",
        '5" gap',
        "\\",
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    ambiguous_tokens = ['\n"\n', ',",', "a", "\n", "\n"]
    texts = [
        *(random_text(seed, 150, mixed_tokens) for seed in range(5)),
        random_text(5, 150, ambiguous_tokens),
        "",
        "\n",
    ]
    header = ",".join(f"c{i}" for i in range(24))
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(
            f"\n{header}\n{text}".encode() if text else b""
        )
    with configured(spark, {SPLIT_BYTES: split_bytes, BATCH_ROWS: batch_rows}):
        df = read_table(spark, str(tmp_path), "position")
    expected = [
        (*fields, *[None] * (24 - len(fields)))
        for text in texts
        for fields in reference_records(text)
    ]
    assert sorted(df.collect()) == [
        (position, *fields) for position, fields in enumerate(expected)
    ]
    assert len(expected) > 100


def test_stray_quotes_drop_no_rows_and_complete_records_are_not_shuffled(
    spark, tmp_path
):
    rows = [
        (i, '5" gap' if i % 50 == 11 else "none", f"A,\nB{i}") for i in range(20_000)
    ]
    lines = (f'{i},{remark},"{route}"\n' for i, remark, route in rows)
    (tmp_path / "plans.csv").write_text("".join(["n,remark,route\n", *lines]))
    with configured(spark, {SPLIT_BYTES: 40_000}), measured(spark) as metrics:
        assert_rows(
            scan_csv(
                spark,
                str(tmp_path),
                "n int",
                multi_line=True,
                index="n",
                infer_numbers=False,
            ),
            rows,
        )
    assert sum(metrics.shuffled) < 200


def test_uses_per_file_headers_and_global_row_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    (tmp_path / "a.csv").write_bytes(
        '﻿,code,"two\nlines"\r\n0,007,x\r\n\r\n1,NA\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text("code\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'k.m,code,z,Z\n1.5," 8\xff",p,q')
    )
    df = scan_csv(spark, str(tmp_path), "code string", multi_line=True, index="id")
    assert df.columns == ["id", "_c0", "code", "two\nlines", "k.m", "z2", "Z3"]
    assert df.orderBy("id").collect() == [
        (0, 0.0, "007", "x", None, None, None),
        (1, 1.0, None, None, None, None, None),
        (2, None, " 8�", None, 1.5, "p", "q"),
    ]


@pytest.mark.parametrize(
    "text, error, message",
    [
        (
            'a,b\n1,2\n3,"cut off\n' + "5,6\n" * 50,
            ValueError,
            "record 3 of .*plans.csv never closes",
        ),
        (
            "a,b\n1,2\n3,4,5\n",
            PySparkException,
            "Record 3 of .*plans.csv has more fields",
        ),
        ("\n", ValueError, "must have headers"),
    ],
    ids=["unclosed", "too many fields", "no header"],
)
def test_malformed_csv_raises_instead_of_losing_data(
    spark, tmp_path, text, error, message
):
    (tmp_path / "plans.csv").write_text(text)
    with configured(spark, {SPLIT_BYTES: 100}), pytest.raises(error, match=message):
        scan_csv(spark, str(tmp_path), multi_line=True).collect()


def test_flight_plans_round_trip_through_csv_ingestion(spark, odd_tables, tmp_path):
    plans = (
        pd.read_parquet(f"{odd_tables}/flight_plans.parquet")
        .drop(columns="row_id")
        .assign(stand="007")
    )
    plans.to_csv(tmp_path / "flight_plans.csv", index=False, lineterminator="\r\n")
    with configured(spark, {SPLIT_BYTES: 20_000}):
        ingested_df = cleaning.ingest_plans_csv(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
    raw_rows = plans.fillna("").itertuples(name=None)
    assert_rows(
        ingested_df,
        [
            tuple(None if value in MISSING_TOKENS else value for value in row)
            for row in raw_rows
        ],
    )
    assert cleaning.clean_plans(spark, str(tmp_path / "out")).count() == len(plans)
    with pytest.raises(FileNotFoundError):
        cleaning.ingest_plans_csv(spark, odd_tables)


@pytest.mark.parametrize(
    "files",
    [
        ['code,name\nEGZQ,"North\nField"\nEGZR,South\n'],
        ["code,name\nEGZQ,North\n", "name,code\nSouth,EGZR\n"],
        ['code,name\n"EG"ZQ,North\nEGZR,"a,""\n"\n'],
    ],
    ids=[
        "line break in a field",
        "columns in another order",
        "text after a closing quote",
    ],
)
def test_detects_files_that_cannot_be_parsed_line_by_line(spark, tmp_path, files):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    expected = [
        (row["code"], row["name"])
        for text in files
        for row in csv.DictReader(io.StringIO(text))
    ]
    assert_rows(scan_csv(spark, str(tmp_path), "code string, name string"), expected)


@pytest.mark.parametrize(
    "last_line, is_plain",
    [
        ('"x, ""y""",""', True),
        ("short", True),
        ("", True),
        ("1,2,3", False),
        ('1,5" gap', False),
        ('1,"open', False),
    ],
)
def test_native_csv_reader_requires_well_formed_lines(
    spark, tmp_path, last_line, is_plain
):
    (tmp_path / "a.csv").write_bytes(("﻿a,b\r\n" + "1,2\r\n" * 40).encode())
    (tmp_path / "b.csv").write_text("\na,b\n" + '"3,4",5\n' * 40 + last_line)
    (tmp_path / "c.csv").write_text("")
    with configured(spark, {SPLIT_BYTES: 100}):
        assert is_line_delimited(spark, str(tmp_path)) == is_plain

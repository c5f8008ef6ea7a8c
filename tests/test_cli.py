"""Tests for the command-line interface."""

import pandas as pd
import pytest

from groundtime import cli


def test_forwards_options_to_job_and_writes_result(spark, tiny_tables, tmp_path):
    options = [
        "--min-duration-s",
        "4000",
        "--output-dir",
        str(tmp_path / "out"),
        "--result",
        str(tmp_path / "result"),
    ]
    cli.main(["adsb_turnarounds", tiny_tables, *options])
    assert pd.read_parquet(tmp_path / "result").turnaround.min() >= 4000
    assert (tmp_path / "out/adsb_turnarounds/_SUCCESS").exists()


def test_parses_comma_separated_list_options(spark, tiny_tables, capsys):
    cli.main(["regression_metrics", tiny_tables, "--names", "MAE,r2"])
    header = capsys.readouterr().out.splitlines()[1]
    assert header.replace("|", " ").split() == ["split", "n_rows", "mae", "r2"]

"""Tests for overwriting saved tables, with a failure injected at each step."""

from itertools import count

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from groundtime.sources import files, versions
from groundtime.sources.csv_tables import read_exported_csv, write_csv
from groundtime.sources.stages import (
    load_stage,
    load_previous_stage,
    load_or_compute_stage,
    save_stage,
    write_stage,
)
from tests.helpers import assert_rows, to_sorted_rows

SCHEMA = "id bigint, part int"


class SimulatedCrash(Exception):
    pass


def table(spark, start_id):
    return spark.range(start_id, start_id + 6, numPartitions=2).selectExpr(
        "id", "int(id % 2) AS part"
    )


@pytest.mark.parametrize(
    "write, load",
    [
        (write_stage, lambda spark, path: load_stage(spark, path, SCHEMA)),
        (write_csv, read_exported_csv),
    ],
    ids=["stage", "export"],
)
def test_failed_write_preserves_existing_version(spark, tmp_path, write, load):
    path = str(tmp_path / "table")
    write(table(spark, 0), path)
    with pytest.raises((PySparkException, Py4JError)):
        write(
            table(spark, 10).selectExpr(
                "if(id = 15, raise_error('lost'), id) AS id", "part"
            ),
            path,
        )
    assert_rows(load(spark, path), table(spark, 0))
    write(table(spark, 20), path)
    assert_rows(load(spark, path), table(spark, 20))


@pytest.mark.parametrize(
    "by_copying", [False, True], ids=["atomic moves", "moves by copying"]
)
@pytest.mark.parametrize("n_moves", range(6))
def test_crash_during_swap_leaves_a_complete_version(
    spark, tmp_path, monkeypatch, n_moves, by_copying
):
    path, move_counter = tmp_path / "table", count()

    def move_or_crash(spark, source, target):
        if next(move_counter) < n_moves:
            return files.move(spark, source, target)
        if by_copying:
            for file in sorted((tmp_path / source).glob("part=*/part-*"))[:3]:
                target_file = tmp_path / target / file.relative_to(source)
                target_file.parent.mkdir(parents=True, exist_ok=True)
                target_file.write_bytes(file.read_bytes())
        raise SimulatedCrash

    write_stage(table(spark, 0), path, ["part"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versions, "move", move_or_crash)
        write_stage(table(spark, 10), path, ["part"])
    recovered_df = load_or_compute_stage(
        spark, path, SCHEMA, lambda: pytest.fail("The stage was computed again")
    )
    assert to_sorted_rows(recovered_df) in (
        to_sorted_rows(table(spark, 0)),
        to_sorted_rows(table(spark, 10)),
    )

    write_stage(table(spark, 20), path, ["part"])
    assert_rows(spark.read.parquet(str(path)), table(spark, 20))
    assert_rows(
        spark.read.parquet(versions.list_previous_versions(spark, path)[0]),
        table(spark, 0),
    )


def test_stage_can_be_overwritten_from_itself_and_rolled_back(spark, tmp_path):
    path = str(tmp_path / "table")
    original_df = save_stage(table(spark, 0), path)
    with pytest.raises(FileNotFoundError):
        load_previous_stage(spark, path)
    assert_rows(
        save_stage(original_df.selectExpr("id + 10 AS id", "part"), path),
        table(spark, 10),
    )
    assert_rows(save_stage(load_previous_stage(spark, path), path), table(spark, 0))


def test_stage_without_success_marker_is_recomputed_not_restored(spark, tmp_path):
    for start_id in (0, 10):
        write_stage(table(spark, start_id), tmp_path / "table")
    (tmp_path / "table/_SUCCESS").unlink()
    assert_rows(
        load_or_compute_stage(
            spark, tmp_path / "table", SCHEMA, lambda: table(spark, 20)
        ),
        table(spark, 20),
    )
    assert len(versions.list_previous_versions(spark, tmp_path / "table")) == 1

"""Tests for JSON feeds, archives, CSV exports and scratch space. Malformed lines are synthetic."""

import csv
import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from playmart import schemas
from playmart.sources import archive, exports, scratch
from tests.support import to_multiset, make_event, make_df, make_log_df


def test_restore_splits_large_file_into_ordered_chunks(spark, tmp_path):
    lines = [
        ("a/day.json.tmp", line_number, f"line {line_number}")
        for line_number in (3, 1, 5, 2, 4)
    ]
    archive.restore_files(
        make_df(spark, lines, archive.ARCHIVE_SCHEMA), tmp_path, lines_per_piece=3
    )
    assert {path.name: path.read_text() for path in (tmp_path / "a").iterdir()} == {
        "day.json.tmp": "line 1\nline 2\nline 3\n",
        "day-piece1.json.tmp": "line 4\nline 5\n",
    }


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(spark, [("../outside", 1, "x")], archive.ARCHIVE_SCHEMA)
    with pytest.raises(PySparkException, match="leaves the root"):
        archive.restore_files(archive_df, tmp_path / "root")
    assert not (tmp_path / "outside").exists()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " x ",
        "007",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "é🎵",
    ]
    texts += ["two\nlines", "two\r\nlines", "end\r", "\ttab", "x" * 20_000]
    numbers = [0.1 + 0.2, 1e-300, 1.5e12, -math.inf]
    events = [make_event(artist=text, userId=text) for text in texts]
    events += [make_event(length=n, ts=2**63 - 1) for n in numbers] + [
        dict.fromkeys(make_event())
    ]
    log_df = make_log_df(spark, events).coalesce(1)
    path = tmp_path / "plays"
    exports.write_csv(log_df, str(path))
    assert to_multiset(exports.read_csv(spark, str(path), schemas.LOG)) == to_multiset(
        log_df
    )

    with next(path.glob("*.csv")).open(newline="", encoding="utf-8") as csv_file:
        artists = [record["artist"] for record in csv.DictReader(csv_file)]
    assert sorted(artists) == sorted(record["artist"] or "" for record in events)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        exports.write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        (file_uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    outer_path = write_scratch_file()
    with scratch.scratch_scope(spark):
        inner_path = write_scratch_file()
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

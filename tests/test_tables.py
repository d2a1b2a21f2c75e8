"""Tests for Parquet table layouts and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from playmart.functions.epoch import DAY_MS
from playmart.plans import star
from playmart.plans.warehouse import Warehouse
from playmart.schemas import INT, STRING, schema_of
from playmart.sources import file_sizing, files, key_folders, revisions
from playmart.sources.layouts import STAR_LAYOUTS, Layout, by_columns
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.tables import ParquetTable
from tests.support import (
    NEW_YEAR_MS,
    SimulatedJobFailure,
    to_multiset,
    make_catalog_df,
    data_files,
    list_data_folders,
    make_event,
    make_df,
    make_log_df,
    count_rows_per_task,
    count_rows_read,
    song,
)

BY_YEAR = Layout(schema_of(year=INT, name=STRING), by_columns("year"))
ROWS = [(2020, "a"), (2020, "b"), (2021, "c"), (None, None)]


@pytest.fixture
def rows_of(spark):
    return lambda rows: make_df(spark, rows, BY_YEAR.schema)


@pytest.fixture
def table(spark, tmp_path, rows_of):
    table = ParquetTable(spark, str(tmp_path / "table"), BY_YEAR)
    table.replace(rows_of(ROWS))
    return table


@pytest.fixture
def small_star(spark):
    timestamps = [NEW_YEAR_MS - DAY_MS, NEW_YEAR_MS, NEW_YEAR_MS + 1, None]
    log_df = make_log_df(
        spark,
        [make_event(ts=ts, userId=user) for ts in timestamps for user in ("7", "007")],
    )
    return star.build_star(
        log_df, make_catalog_df(spark, [song(), song(artist_id="0/1=2", year=0)])
    )


def corrupt_files(directory: str, sparing: str) -> None:
    """Corrupt data files so that reading them fails, skipping paths that contain `sparing`."""
    for file_path in data_files(directory):
        if sparing not in file_path:
            Path(directory, file_path).write_bytes(b"not parquet")


@pytest.mark.parametrize("layout", STAR_LAYOUTS)
def test_layout_round_trip_preserves_schema_and_rows(
    spark, tmp_path, small_star, layout
):
    Warehouse(spark, str(tmp_path), layout).store(small_star.tables())
    for name, stored_df in Warehouse(spark, str(tmp_path)).read_star().tables().items():
        assert stored_df.schema == STAR_LAYOUTS[layout][name].schema
        assert to_multiset(stored_df) == to_multiset(
            small_star.tables()[name].select(*stored_df.columns)
        )


def test_read_month_prunes_other_partitions(spark, tmp_path, small_star):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store({"songplays": small_star.songplays, "time": small_star.time})
    corrupt_files(warehouse.root, sparing="year=2020/month=12")
    assert to_multiset(warehouse.read_month(2020, 12).select("day", "week")) == {
        (31, 53): 4
    }
    assert warehouse.read_month(1999, 1).isEmpty()


def test_subsecond_negative_timestamps_belong_to_january_1970(spark, tmp_path):
    log_df = make_log_df(spark, [make_event(ts=ts) for ts in (-1000, -999, -1, 0)])
    warehouse = Warehouse(spark, str(tmp_path), "monthly")
    warehouse.store(star.build_star(log_df, make_catalog_df(spark, [song()])).tables())
    december, january = (
        to_multiset(
            warehouse.read_month(*year_month).select(
                "start_time", "month", "day", "hour"
            )
        )
        for year_month in ((1969, 12), (1970, 1))
    )
    assert december == to_multiset([(-1000, 12, 31, 23)])
    assert january == to_multiset([(ts, 1, 1, 0) for ts in (-999, -1, 0)])


@pytest.mark.parametrize(
    ("layout", "name", "column", "value", "folder", "rows"),
    [
        ("daily", "songplays", "start_time", NEW_YEAR_MS, "epoch_day=18628", 4),
        (
            "instant",
            "songplays",
            "start_time",
            NEW_YEAR_MS,
            f"start_time={NEW_YEAR_MS}",
            4,
        ),
        ("daily", "time", "timestamp", "2021-01-01 00:00:00", "date=2021-01-01", 2),
        (
            "instant",
            "time",
            "timestamp",
            "2021-01-01 00:00:00",
            "timestamp=2021-01-01",
            2,
        ),
    ],
)
def test_timestamp_lookup_reads_single_partition(
    spark, tmp_path, small_star, layout, name, column, value, folder, rows
):
    table = Warehouse(spark, str(tmp_path), layout).table(name)
    table.replace(small_star.tables()[name])
    corrupt_files(table.path, sparing=folder)
    assert to_multiset(table.find(column, value).select(column)) == {(value,): rows}


def test_file_count_scales_with_partition_size(spark, tmp_path, rows_of):
    table = ParquetTable(spark, str(tmp_path), replace(BY_YEAR, rows_per_file=100))
    rows = [(2019, str(n)) for n in range(350)] + ROWS
    table.replace(rows_of(rows).coalesce(1))
    assert len(data_files(tmp_path / "year=2019")) == 3
    assert len(data_files(tmp_path)) == 6
    assert to_multiset(table.read()) == to_multiset(rows)


def test_replace_ignores_session_partition_overwrite_mode(configure, table, rows_of):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(rows_of([(2022, "d")]))
    assert list_data_folders(table.path) == {"year=2022"}
    table.replace(rows_of([]))
    assert table.read().schema == BY_YEAR.schema and table.read().isEmpty()


@pytest.mark.parametrize("threshold", ["10m", "1", "-1"])
def test_append_missing_inserts_only_new_rows(configure, table, rows_of, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    files_before = data_files(table.path)
    incoming_df = rows_of([(2020, "a"), (2020, ""), (None, None)])
    for _ in range(2):
        assert set(table.append_missing(incoming_df)) == {(2020,), (None,)}
    assert to_multiset(table.read()) == to_multiset([*ROWS, (2020, "")])
    assert files_before.items() < data_files(table.path).items()


def test_first_append_returns_partitions_without_scanning_them(
    spark, tmp_path, rows_of
):
    table = ParquetTable(spark, str(tmp_path / "new"), BY_YEAR)
    partitions = []
    assert table.stored_partitions() == []
    assert (
        count_rows_read(
            spark, lambda: partitions.extend(table.append_missing(rows_of(ROWS)))
        )
        == 0
    )
    assert to_multiset(partitions) == to_multiset([(2020,), (2021,), (None,)])


def test_append_missing_is_idempotent_for_empty_partition_key(spark, tmp_path, rows_of):
    table = ParquetTable(
        spark, str(tmp_path / "t"), Layout(BY_YEAR.schema, by_columns("name"))
    )
    for _ in range(2):
        table.append_missing(rows_of([(1, ""), (2, "007")]))
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, "007")])


def test_append_does_not_commit_stale_output_from_killed_job(table, rows_of):
    stale_task_dir = Path(
        table.path, "_temporary/0/task_202101010000_0001_m_000000/year=2020"
    )
    shutil.copytree(Path(table.path, "year=2021"), stale_task_dir)
    table.append_missing(rows_of([(2020, "c")]))
    assert to_multiset(table.read()) == to_multiset([*ROWS, (2020, "c")])


def test_rewrite_clears_emptied_partitions_and_preserves_unaffected_ones(table):
    unaffected_files = data_files(f"{table.path}/year=2020")
    affected_partitions = [(2021,), (None,)]
    table.rewrite(
        table.read(affected_partitions).where("name = 'c'"), affected_partitions
    )
    assert to_multiset(table.read()) == to_multiset(ROWS[:3])
    assert data_files(f"{table.path}/year=2020") == unaffected_files
    assert not data_files(f"{table.path}.staged")


@pytest.mark.parametrize("touched", [None, [(2020,)]])
def test_interrupted_rewrite_does_not_lose_rows(table, rows_of, stop_at, touched):
    stop_at(ParquetTable, "_write")
    with pytest.raises(SimulatedJobFailure):
        table.rewrite(table.read(touched).where("name IS DISTINCT FROM 'a'"), touched)
    # Simulate the worst case: Spark has deleted the partition directory but written nothing yet.
    shutil.rmtree(f"{table.path}/year=2020")

    assert to_multiset(table.read()) == to_multiset(ROWS[1:])
    table.append_missing(rows_of([(2020, "b"), (2022, "d")]))
    assert to_multiset(table.read()) == to_multiset([*ROWS[1:], (2022, "d")])
    assert "year=2020" in list_data_folders(table.path)


def test_replace_discards_interrupted_rewrite(table, rows_of, stop_at):
    stop_at(ParquetTable, "_write")
    with pytest.raises(SimulatedJobFailure):
        table.rewrite(table.read([(2020,)]), [(2020,)])
    unpartitioned_table = replace(table, layout=Layout(BY_YEAR.schema))
    unpartitioned_table.replace(rows_of([(1, "new")]))
    assert to_multiset(unpartitioned_table.read()) == to_multiset([(1, "new")])


def test_revision_merge_and_compaction_preserve_rows(
    table, rows_of, stop_at, monkeypatch
):
    monkeypatch.setattr(revisions, "MAX_REVISIONS", 2)
    mor_table = MergeOnReadTable(table, ("year",))
    unaffected_files = data_files(f"{table.path}/year=2021")
    mor_table.revise(rows_of([(2020, "old"), (2022, "gone")]))
    mor_table.revise(
        rows_of([(2020, "new")]), removed=rows_of([(2020, None), (2022, None)])
    )
    stop_at(files, "rename", after=True)
    with pytest.raises(SimulatedJobFailure):
        mor_table.revise(rows_of([(2023, "d")]))
    expected = [(2020, "new"), (2021, "c"), (2023, "d"), (None, None)]
    assert to_multiset(mor_table.read()) == to_multiset(expected) and to_multiset(
        table.read()
    ) == to_multiset(ROWS)
    assert to_multiset(mor_table.read([(2020,), (2022,)])) == to_multiset(expected[:1])

    monkeypatch.setattr(revisions, "FOLD_BYTES", 0)
    mor_table.revise(rows_of([(2023, "d")]))
    assert (
        to_multiset(mor_table.read())
        == to_multiset(table.read())
        == to_multiset(expected)
    )
    assert data_files(f"{table.path}/year=2021") == unaffected_files

    revision_dirs = list_data_folders(f"{table.path}.revisions")
    mor_table.revise(rows_of([(2024, "e")]))
    assert to_multiset(mor_table.read()) == to_multiset([*expected, (2024, "e")])
    assert list_data_folders(f"{table.path}.revisions") == revision_dirs


def test_per_key_partition_directories_and_counts_match_spark(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    keys = [
        None,
        "",
        "7",
        "007",
        "%41",
        "..",
        "_a",
        *(f"a{chr(c)}b" for c in range(1, 128)),
    ]
    layout = Layout(schema_of(year=INT, key=STRING, n=INT), by_columns("year", "key"))
    records = [(0, key, n) for key in keys for n in range(3)] + [(None, "7", None)]
    df = make_df(spark, records, layout.schema)
    df.write.partitionBy("year", "key").parquet(str(tmp_path / "plain"))
    table = ParquetTable(spark, f"file:{tmp_path}/by key", layout)
    table.replace(make_df(spark, [(1, "stale", 0)], layout.schema))
    table.replace(df)

    assert list_data_folders(tmp_path / "by key") == list_data_folders(
        tmp_path / "plain"
    )
    assert not list((tmp_path / "by key").rglob(".part-*"))
    assert to_multiset(table.read()) == to_multiset(layout.as_stored(df))
    counts_df = table.count_partitions()
    assert to_multiset(counts_df) == to_multiset(
        layout.as_stored(df).groupBy("year", "key").count()
    )
    assert not counts_df.inputFiles()


def test_per_key_write_creates_success_marker_only_on_completion(
    spark, tmp_path, rows_of, stop_at
):
    table = ParquetTable(
        spark, str(tmp_path), replace(BY_YEAR, folders=by_columns("name"))
    )
    table.replace(rows_of([]))
    assert (tmp_path / "_SUCCESS").exists() and table.count_partitions().isEmpty()
    stop_at(key_folders, "write_folders", after=True)
    with pytest.raises(SimulatedJobFailure):
        table.replace(rows_of(ROWS))
    assert not (tmp_path / "_SUCCESS").exists()


def test_wide_rows_split_into_more_files_unless_below_min_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sizing, "SORTED_BYTES", 100_000)
    monkeypatch.setattr(file_sizing, "LEAST_FILE_BYTES", 20_000)
    high_cardinality_df = spark.range(4_000).selectExpr(
        "2020 AS year", "sha2(string(id), 256) AS name"
    )
    low_cardinality_df = spark.range(4_000).selectExpr(
        "2021 AS year", "lpad(id % 50, 64, 'x') AS name"
    )
    table = ParquetTable(spark, str(tmp_path), replace(BY_YEAR, rows_per_file=10_000))
    table.replace(high_cardinality_df.union(low_cardinality_df))
    assert [len(data_files(tmp_path / f"year={year}")) for year in (2020, 2021)] == [
        4,
        1,
    ]
    assert to_multiset(table.read()) == to_multiset(
        high_cardinality_df.union(low_cardinality_df)
    )
    assert max(count_rows_per_task(table.layout.arrange(high_cardinality_df))) < 1_200


def test_each_output_file_is_sorted_in_its_own_task(rows_of):
    df = rows_of([(2020, str(n)) for n in range(2_000)])
    assert (
        len(count_rows_per_task(replace(BY_YEAR, rows_per_file=100).arrange(df))) == 20
    )

"""End-to-end tests for the batch jobs and CLI, from JSON input to output tables.

The malformed log line is synthetic test data.
"""

import re
from pathlib import Path

import pytest

from playmart import cli
from playmart.definitions import all_queries
from playmart.events import CLOSE_ACCOUNT
from playmart.functions.epoch import DAY_MS
from playmart.plans import jobs
from playmart.plans.warehouse import EXPORT_SCHEMAS, IncompleteOutputError, Warehouse
from playmart.sources import exports
from playmart.sources.tables import ParquetTable
from tests.support import (
    NEW_YEAR_MS,
    SimulatedJobFailure,
    to_multiset,
    data_files,
    list_data_folders,
    make_event,
    song,
    write_lines,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Expected (row count, distinct key count) per output for the input feeds below.
EXPECTED_COUNTS = {
    "songs": (2, 2),
    "artists": (2, 1),
    "plays": (3, 3),
    "users": (4, 2),
    "time": (3, 3),
    "songplays": (2, 2),
}


@pytest.fixture
def source(tmp_path) -> str:
    songs = [
        song(),
        song(),
        song(song_id="S2", title="Two\nlines", artist_id="", year=0),
    ]
    events = [
        make_event(),
        make_event(),
        make_event(ts=NEW_YEAR_MS - DAY_MS, userId="007", song="Two\nlines"),
        make_event(ts=NEW_YEAR_MS + 1, userId="", song="Unlisted"),
        make_event(page="Home", ts=5),
    ]
    write_lines(tmp_path / "in/song-data/A/B/C/songs.json", songs)
    write_lines(tmp_path / "in/log-data/first.json", [*events, "", '{"cut": "of'])
    return str(tmp_path / "in")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "out")


def assert_complete(warehouse: Warehouse) -> None:
    expected = [
        (name, fmt, *EXPECTED_COUNTS[name])
        for name in EXPECTED_COUNTS
        for fmt in ("csv", "parquet")
    ]
    expected.remove(("plays", "parquet", *EXPECTED_COUNTS["plays"]))
    assert to_multiset(warehouse.count_outputs()) == to_multiset(expected)


def collect_star_tables(warehouse: Warehouse) -> dict:
    return {
        name: to_multiset(df) for name, df in warehouse.read_star().tables().items()
    }


def test_refresh_writes_all_outputs_with_keyed_partition_layout(spark, source, target):
    cli.main(["refresh", Path(source).as_uri(), Path(target).as_uri()])
    month_partitions = ["year=2020/month=12", "year=2021/month=1"]
    assert list_data_folders(target) == {
        "songs/year=2001/artist_id=A1",
        f"songs/year=0/artist_id={NULL_PARTITION}",
        *(f"artists/artist_id={artist}" for artist in ("A1", NULL_PARTITION)),
        *(f"users/userid={user}" for user in ("7", "007", NULL_PARTITION)),
        *(
            f"{table}/{month}"
            for table in ("time", "songplays")
            for month in month_partitions
        ),
        *(f"csv/{name}" for name in EXPECTED_COUNTS),
    }
    for name, schema in EXPORT_SCHEMAS.items():
        for path in Path(target, "csv", name).glob("*.csv"):
            assert path.read_text().splitlines()[0] == ",".join(schema.names)
    warehouse = Warehouse(spark, target)
    assert_complete(warehouse)
    assert ("",) in to_multiset(warehouse.read_export("users").select("userid"))


def test_activity_job_can_run_before_catalog_job_with_different_layout(
    spark, source, target
):
    jobs.run_activity_job(spark, source, target, jobs.JobOptions("daily", "refuse"))
    assert not Path(target, "songs").exists()
    jobs.run_catalog_job(spark, source, target, jobs.JobOptions("keyed", "refuse"))
    assert_complete(Warehouse(spark, target))


def test_layout_change_removes_old_partitions(spark, source, target):
    jobs.run_catalog_job(spark, source, target)
    cli.main(["catalog", source, target, "--layout", "compact", "--keep-duplicates"])
    assert list_data_folders(f"{target}/songs") == {"year=0", "year=2001"}
    assert list_data_folders(f"{target}/artists") == {"."}
    assert Warehouse(spark, target).read("songs").count() == 3


def test_refuse_mode_writes_nothing_when_outputs_exist(spark, source, target, capsys):
    jobs.run_catalog_job(spark, source, target)
    files_before = data_files(target)
    with pytest.raises(SystemExit):
        cli.main(["refresh", source, target, "--if-exists", "refuse"])
    assert "outputs exist already" in capsys.readouterr().err
    assert data_files(target) == files_before


@pytest.mark.parametrize("if_exists", jobs.IF_EXISTS_CHOICES)
def test_retry_completes_interrupted_refresh(spark, source, target, stop_at, if_exists):
    options = jobs.JobOptions(if_exists=if_exists)
    stop_at(exports, "write_csv", call=3)
    with pytest.raises(SimulatedJobFailure):
        jobs.run_full_refresh(spark, source, target, options)
    with pytest.raises(IncompleteOutputError):
        Warehouse(spark, target).read("songs")
    assert_complete(jobs.run_full_refresh(spark, source, target, options))


def test_fail_mode_aborts_on_malformed_line_before_writing(source, target, capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh", source, target, "--bad-lines", "fail"])
    assert "bad line in log-data" in capsys.readouterr().err
    assert not Path(target).exists()


@pytest.mark.parametrize("layout", ["keyed", "compact"])
def test_incremental_merge_matches_full_refresh(
    spark, source, target, tmp_path, layout
):
    options = jobs.JobOptions(layout)
    jobs.run_full_refresh(spark, source, target, options)
    write_lines(
        Path(source, "log-data/next.json"), [make_event(), make_event(userId="9", ts=0)]
    )
    cli.main(["merge", source, target, "--log-pattern", "log-data/next.json"])
    write_lines(
        Path(source, "song-data/N/E/W/a.json"), [song(song_id="S3", title="Unlisted")]
    )
    cli.main(["merge", source, target, "--catalog-pattern", "song-data/N/E/W/*"])
    cli.main(["compact", target])

    refreshed = jobs.run_full_refresh(spark, source, str(tmp_path / "again"), options)
    assert collect_star_tables(Warehouse(spark, target)) == collect_star_tables(
        refreshed
    )
    assert len(data_files(f"{target}/songplays")) == 3


def test_merge_requires_published_star_schema(source, target, capsys):
    with pytest.raises(SystemExit):
        cli.main(["merge", source, target])
    assert "publish it first" in capsys.readouterr().err


def test_erase_removes_closed_accounts_from_tables_and_exports(spark, source, target):
    write_lines(
        Path(source, "log-data/next.json"),
        [make_event(page=CLOSE_ACCOUNT, userId="007")],
    )
    warehouse = jobs.run_full_refresh(spark, source, target)
    cli.main(["erase", source, target])
    cases = {
        "users": (warehouse.read("users"), "userid", {"7", None}),
        "facts": (warehouse.read("songplays"), "user_id", {"7"}),
        "exported users": (warehouse.read_export("users"), "userid", {"7", "", None}),
        "exported facts": (warehouse.read_export("songplays"), "user_id", {"7"}),
        "exported plays": (warehouse.read_export("plays"), "userId", {"7", ""}),
    }
    for name, (df, column, expected_user_ids) in cases.items():
        assert {row[column] for row in df.collect()} == expected_user_ids, name
    assert not [
        folder
        for folder in list_data_folders(target)
        if "007" in folder or "staged" in folder
    ]


def test_sql_and_audit_commands_read_stored_star_schema(
    spark, source, target, tmp_path, capsys
):
    jobs.run_full_refresh(spark, source, target, jobs.JobOptions("daily"))
    cli.main(
        ["sql", target, "SELECT min(title) FROM songplays JOIN songs USING (song_id)"]
    )
    assert "Alpha" in capsys.readouterr().out
    cli.main(["audit", target, "--output", str(tmp_path / "audit")])
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert to_multiset(audit_df.select("orphan_facts")) == {(0,): 4}


def test_feeds_are_queryable_with_or_without_star_schema(spark, source, target, capsys):
    # Three events match two catalog rows each, and one event matches a single row.
    count_sql = (
        "SELECT count(*) || ' pairs' FROM log_data JOIN song_data ON song = title"
    )
    cli.main(["feed-sql", source, count_sql])
    assert "7 pairs" in capsys.readouterr().out
    jobs.run_full_refresh(spark, source, target, jobs.JobOptions("monthly"))
    unmatched_sql = "SELECT song FROM log_data ANTI JOIN songplays ON ts = start_time"
    cli.main(["sql", target, unmatched_sql, "--feeds", source])
    assert "Unlisted" in capsys.readouterr().out


def test_wide_and_export_commands_write_outputs(spark, source, target, capsys):
    cli.main(["wide", source, target])
    wide_df = spark.read.parquet(f"{target}/wide_songplays").select(
        "title", "artist_name", "month"
    )
    assert to_multiset(wide_df) == to_multiset(
        [("Alpha", "Ann", 1), ("Two\nlines", None, 12)]
    )
    cli.main(["export", source, target])
    assert "userAgent" in capsys.readouterr().out and data_files(
        f"{target}/csv/plays_all_fields"
    )


@pytest.mark.parametrize("layout", ["keyed", "monthly"])
def test_retried_withdrawal_matches_load_without_withdrawn_file(
    spark, source, target, stop_at, layout
):
    expected = collect_star_tables(
        jobs.run_full_refresh(spark, source, target, jobs.JobOptions(layout))
    )
    bad_events = [
        make_event(),
        make_event(ts=NEW_YEAR_MS + 7, userId=None),
        make_event(ts=0, userId="9"),
    ]
    write_lines(Path(source, "log-data/_wrong 1+1.json"), bad_events)
    warehouse = jobs.run_full_refresh(spark, source, target, jobs.JobOptions(layout))
    december_files = data_files(f"{target}/songplays/year=2020/month=12")
    assert collect_star_tables(warehouse) != expected

    command = ["withdraw", source, target, "log-data/_wrong 1+?.json"]
    stop_at(ParquetTable, "_copy_in", call=2)
    with pytest.raises(SimulatedJobFailure):
        cli.main(command)
    cli.main(command)
    assert collect_star_tables(warehouse) == expected
    assert data_files(f"{target}/songplays/year=2020/month=12") == december_files
    files_before = data_files(target)
    cli.main(command)
    assert data_files(target) == files_before


def test_streaming_jobs_share_output_root(spark, source, target):
    for job in ("songplays", "ingest"):
        cli.main(["stream", source, target, job])
    assert Warehouse(spark, target).read("songplays").count() == 2
    assert spark.read.parquet(f"{target}/events").count() == 4


def test_cli_lists_and_runs_named_queries(small_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    cli.main(
        [
            "query",
            "top_songs",
            small_dir,
            "--output",
            f"{tmp_path}/top",
            "--format",
            "csv",
        ]
    )
    (csv_path,) = tmp_path.glob("top/*.csv")
    assert csv_path.read_text().startswith("position,song_id,title,plays,listeners\n1,")

"""Tests that incremental loads are idempotent and modify only the affected data."""

from pathlib import Path

import pytest

from playmart import schemas
from playmart.functions.epoch import DAY_MS
from playmart.maintenance import compaction, erasure, merges, songs, users, withdrawal
from playmart.plans import star
from playmart.plans.warehouse import Warehouse
from playmart.sources import files as storage
from playmart.sources.layouts import Layout
from playmart.sources.revisions import MergeOnReadTable
from playmart.sources.tables import ParquetTable
from tests.support import (
    NEW_YEAR_MS,
    SimulatedJobFailure,
    to_multiset,
    make_catalog_df,
    data_files,
    make_event,
    run_and_get_plan,
    make_df,
    make_log_df,
    song,
)

NOVEMBER = NEW_YEAR_MS - 40 * DAY_MS
DECEMBER = NEW_YEAR_MS - DAY_MS
EVENTS = [
    make_event(ts=NOVEMBER),
    make_event(ts=DECEMBER, userId="007"),
    make_event(ts=None),
    make_event(song="New"),
]


@pytest.fixture
def songplays(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("songplays")
    table.replace(
        star.build_songplays(
            make_log_df(spark, EVENTS), make_catalog_df(spark, [song()])
        )
    )
    return table


def test_late_arriving_facts_merge_into_month_partition_without_duplicates(
    spark, songplays
):
    november_files = data_files(f"{songplays.path}/year=2020/month=11")
    batch_df = make_log_df(
        spark, [*EVENTS[1:], make_event(ts=DECEMBER + 1), make_event(ts=DECEMBER + 1)]
    )
    for _ in range(2):
        merges.merge_log_delivery(songplays, batch_df, make_catalog_df(spark, [song()]))
    expected = [(NOVEMBER, 11), (DECEMBER, 12), (DECEMBER + 1, 12), (None, None)]
    assert to_multiset(songplays.read().select("start_time", "month")) == to_multiset(
        expected
    )
    assert data_files(f"{songplays.path}/year=2020/month=11") == november_files


def test_merge_pushes_down_batch_date_filter(spark, configure, songplays):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    batch_df = make_log_df(spark, [make_event(ts=DECEMBER + 5)])
    facts_df = star.build_songplays(batch_df, make_catalog_df(spark, [song()]))
    missing_df = songplays.missing(facts_df, [(2020, 12)])
    assert f"GreaterThanOrEqual(start_time,{DECEMBER})" in run_and_get_plan(missing_df)


def test_merge_is_idempotent_for_out_of_range_timestamps(spark, songplays):
    batch_df = make_log_df(spark, [make_event(ts=2**63 - 1), make_event(ts=-(2**63))])
    for _ in range(2):
        merges.merge_log_delivery(songplays, batch_df, make_catalog_df(spark, [song()]))
    assert songplays.read().count() == 5


def test_compaction_merges_small_files_and_preserves_rows(spark, songplays):
    batch_df = make_log_df(
        spark, [make_event(ts=DECEMBER + 1), make_event(ts=None, userId="8")]
    )
    merges.merge_log_delivery(songplays, batch_df, make_catalog_df(spark, [song()]))
    rows_before = to_multiset(songplays.read())
    november_files = data_files(f"{songplays.path}/year=2020/month=11")

    assert compaction.compact(songplays, small_file_bytes=10) == []
    assert set(compaction.compact(songplays)) == {(2020, 12), (None, None)}
    assert (
        to_multiset(songplays.read()) == rows_before
        and len(data_files(songplays.path)) == 3
    )
    assert data_files(f"{songplays.path}/year=2020/month=11") == november_files
    assert compaction.compact(songplays) == []


def test_backfill_is_idempotent(spark, songplays):
    log_df = make_log_df(spark, EVENTS)
    batch_df = make_catalog_df(spark, [song(), song(title="New")])
    inserted_df = merges.backfill_catalog_delivery(songplays, log_df, batch_df)
    assert to_multiset(inserted_df.select("start_time")) == to_multiset(
        [(NEW_YEAR_MS,)]
    )
    files_before = data_files(songplays.path)
    assert merges.backfill_catalog_delivery(songplays, log_df, batch_df).isEmpty()
    assert data_files(songplays.path) == files_before and songplays.read().count() == 4


def test_account_erasure_rewrites_only_affected_partitions(spark, songplays):
    november_files = data_files(f"{songplays.path}/year=2020/month=11")
    closed_accounts_df = make_df(spark, [("007",), ("unknown",)], "user_id string")
    assert erasure.erase_accounts(songplays, "user_id", closed_accounts_df) == (3, 2, 1)
    assert data_files(f"{songplays.path}/year=2020/month=11") == november_files
    files_before = data_files(songplays.path)
    assert erasure.erase_accounts(songplays, "user_id", closed_accounts_df) == (2, 2, 0)
    assert data_files(songplays.path) == files_before


@pytest.mark.parametrize("layout", ["keyed", "monthly"])
def test_retry_completes_interrupted_song_upsert(spark, tmp_path, stop_at, layout):
    base_table = Warehouse(spark, str(tmp_path), layout).table("songs")
    rejected_table = ParquetTable(
        spark, str(tmp_path / "rejected"), Layout(schemas.SONGS)
    )
    existing_songs = [song(), song(year=1990), song(song_id="kept"), song(song_id=None)]
    base_table.replace(star.build_songs(make_catalog_df(spark, existing_songs)))
    batch_df = make_catalog_df(
        spark, [song(year=1), song(song_id="new"), song(song_id=None, year=2)]
    )

    target_table = MergeOnReadTable(base_table, ("song_id",))
    stop_at(storage, "write_text")
    with pytest.raises(SimulatedJobFailure):
        songs.upsert_songs(target_table, batch_df, rejected_table)
    assert to_multiset(target_table.read()) == to_multiset(base_table.read())
    changes_df = songs.upsert_songs(target_table, batch_df, rejected_table)
    assert to_multiset(changes_df) == to_multiset(
        [("S1", "updated"), ("new", "inserted")]
    )

    stop_at(ParquetTable, "_copy_in")
    with pytest.raises(SimulatedJobFailure):
        target_table.fold()
    assert songs.upsert_songs(target_table, batch_df, rejected_table).isEmpty()
    target_table.fold()
    expected = [("S1", 1), ("kept", 2001), ("new", 2001), (None, 2001)]
    assert to_multiset(base_table.read().select("song_id", "year")) == to_multiset(
        expected
    )
    assert to_multiset(rejected_table.read().select("song_id", "year")) == to_multiset(
        [(None, 2)]
    )


def test_late_event_does_not_overwrite_newer_user_record(spark, tmp_path):
    base_table = ParquetTable(spark, str(tmp_path / "users"), users.CURRENT_USERS)
    base_table.replace(
        users.current_users(
            make_log_df(spark, [make_event(ts=5, userId=u) for u in "ab"])
        )
    )
    ts_by_user = {"a": 4, "b": 5, "c": 1, "": 9, "untimed": None}
    batch_df = make_log_df(
        spark,
        [make_event(userId=u, ts=ts, level="paid") for u, ts in ts_by_user.items()],
    )

    target_table = MergeOnReadTable(base_table, ("user_id",))
    assert to_multiset(users.upsert_users(target_table, batch_df)) == to_multiset(
        [("b", "updated"), ("c", "inserted")]
    )
    files_before = data_files(tmp_path)
    assert users.upsert_users(target_table, batch_df).isEmpty()
    assert data_files(tmp_path) == files_before
    levels_df = target_table.read().select("user_id", "level")
    assert to_multiset(levels_df) == to_multiset(
        [("a", "free"), ("b", "paid"), ("c", "paid")]
    )


def test_small_upsert_does_not_rewrite_base_files(spark, tmp_path):
    base_table = Warehouse(spark, str(tmp_path), "monthly").table("songs")
    base_table.replace(
        make_catalog_df(spark, [song(song_id=f"S{n}") for n in range(20_000)])
    )
    target_table = MergeOnReadTable(base_table, ("song_id",))
    files_before = data_files(tmp_path)
    batch_df = make_catalog_df(
        spark, [song(song_id=f"S{200 * n}", year=1) for n in range(100)]
    )
    rejected_table = ParquetTable(
        spark, str(tmp_path / "rejected"), Layout(schemas.SONGS)
    )

    assert songs.upsert_songs(target_table, batch_df, rejected_table).count() == 100
    files_after = data_files(tmp_path)
    file_sizes = {name: Path(tmp_path, name).stat().st_size for name in files_after}
    assert files_before.items() < files_after.items()
    assert sum(file_sizes[name] for name in files_before) > 0.9 * sum(
        file_sizes.values()
    )
    assert to_multiset(target_table.read().select("year")) == {
        (1,): 100,
        (2001,): 19_900,
    }


def test_withdrawal_joins_only_affected_catalog_rows(
    spark, tmp_path, configure, monkeypatch
):
    catalog_df = make_catalog_df(
        spark, [song(song_id=f"S{n // 2}", title=str(n)) for n in range(200)]
    )
    withdrawn_df = make_log_df(
        spark, [make_event(song="0"), make_event(song="2", ts=NEW_YEAR_MS + 1)]
    )
    remaining_df = make_log_df(
        spark, [make_event(song="1"), make_event(song="4", ts=NEW_YEAR_MS + 2)]
    )
    warehouse = Warehouse(spark, str(tmp_path), "monthly")
    warehouse.store(
        star.build_star(withdrawn_df.union(remaining_df), catalog_df).tables()
    )
    original_build_songplays = star.build_songplays
    catalog_row_counts = []

    def build_songplays_spy(log_df, candidate_songs_df):
        catalog_row_counts.append(candidate_songs_df.count())
        return original_build_songplays(log_df, candidate_songs_df)

    monkeypatch.setattr(star, "build_songplays", build_songplays_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    shared_rows = withdrawal.withdraw_events(
        warehouse, withdrawn_df, remaining_df, catalog_df
    )
    assert to_multiset(warehouse.read("songplays").select("song_id")) == to_multiset(
        [("S0",), ("S2",)]
    )
    assert to_multiset(shared_rows["songplays"].select("song_id")) == to_multiset(
        [("S0",)]
    )
    assert catalog_row_counts == [2, 1]

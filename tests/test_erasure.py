"""Erasure removes an account from every file, even after a failed erasure or an earlier failed job."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from playmart.maintenance.erasure import IncompleteErasure, erase_from_warehouse
from playmart.plans import star
from playmart.plans.warehouse import Warehouse
from playmart.sources.tables import ParquetTable
from tests.support import (
    NEW_YEAR_MS,
    SimulatedJobFailure,
    to_multiset,
    make_catalog_df,
    make_event,
    make_df,
    make_log_df,
    song,
)

CLOSED_USER_ID = "closed-account"
OUTPUTS = ["users", "songplays", "csv/users", "csv/songplays", "csv/plays"]
# Each output takes three writes (stage, copy in, clear staging): (path suffix, nth write to that path).
WRITE_STEPS = [(".staged/rows", 1), ("", 1), (".staged/rows", 2)]
WRITES = [
    (output + suffix, nth_write)
    for output in OUTPUTS
    for suffix, nth_write in WRITE_STEPS
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("published")
    log = make_log_df(
        spark, [make_event(), make_event(userId=CLOSED_USER_ID, ts=NEW_YEAR_MS + 1)]
    )
    tables = star.build_star(log, make_catalog_df(spark, [song()])).tables() | {
        "plays": log
    }
    Warehouse(spark, str(root), "monthly").publish(tables)
    return root


@pytest.fixture
def warehouse(spark, published, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(published, tmp_path / "star")))


def erase(warehouse: Warehouse) -> None:
    erase_from_warehouse(
        warehouse, make_df(warehouse.spark, [(CLOSED_USER_ID,)], "user_id string")
    )


def assert_erased(warehouse: Warehouse) -> None:
    for path in filter(Path.is_file, Path(warehouse.root).rglob("*")):
        is_parquet = path.suffix == ".parquet"
        content = (
            pq.ParquetFile(path).read().to_pylist() if is_parquet else path.read_bytes()
        )
        assert CLOSED_USER_ID not in f"{path} {content}"
    assert to_multiset(warehouse.read("songplays").select("user_id")) == {("7",): 1}
    assert to_multiset(warehouse.read("users").select("userid")) == {("7",): 1}
    assert [
        warehouse.read_export(n).count() for n in ("users", "songplays", "plays")
    ] == [1, 1, 1]


def test_rerun_completes_erasure_after_failure_at_any_write(
    spark, published, tmp_path, monkeypatch
):
    writes_until_failure = {}

    def inject_failure(write):
        def fail_or_write(writer, path):
            writes_until_failure[path] = writes_until_failure.get(path, 0) - 1
            if writes_until_failure[path] == 0:
                # Worst case: the overwrite has deleted the old files but not yet written new ones.
                for file in Path(path).rglob("part-*"):
                    file.unlink()
                raise SimulatedJobFailure(path)
            write(writer, path)

        return fail_or_write

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, inject_failure(getattr(DataFrameWriter, name))
        )

    def fail_and_rerun(write_index: int) -> None:
        warehouse = Warehouse(
            spark, str(shutil.copytree(published, tmp_path / str(write_index)))
        )
        output, nth_write = WRITES[write_index]
        writes_until_failure[f"{warehouse.root}/{output}"] = nth_write
        with pytest.raises(SimulatedJobFailure):
            erase(warehouse)
        assert ("7",) in to_multiset(warehouse.read_export("plays").select("userId"))
        erase(warehouse)
        assert_erased(warehouse)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(fail_and_rerun, range(len(WRITES))))


@pytest.mark.parametrize("after", [False, True])
def test_erases_staged_copy_left_by_failed_compaction(warehouse, stop_at, after):
    stop_at(ParquetTable, "_copy_in", after=after)
    with pytest.raises(SimulatedJobFailure):
        warehouse.table("songplays").rewrite(warehouse.read("songplays"))
    erase(warehouse)
    assert_erased(warehouse)


def test_erases_temporary_files_left_by_killed_write(warehouse):
    table_dir = Path(warehouse.root, "songplays")
    shutil.copytree(
        table_dir / "year=2021", table_dir / "_temporary/0/task_1/year=2021"
    )
    erase(warehouse)
    assert_erased(warehouse)


def test_unmanaged_copy_is_reported_but_not_deleted(warehouse):
    copy_dir = shutil.copytree(
        f"{warehouse.root}/users", f"{warehouse.root}/users.staged/by-hand"
    )
    with pytest.raises(IncompleteErasure, match="by-hand"):
        erase(warehouse)
    assert list(Path(copy_dir).glob("part-*")) and warehouse.read("users").count() == 1

"""Helpers for building test data and comparing results."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.definitions import with_shared_ctes
from playmart.sources.archive import ARCHIVE_SCHEMA

TABLE_SCHEMAS = {
    "song_catalog": schemas.CATALOG,
    "catalog_delta": schemas.CATALOG,
    "activity_log": schemas.LOG,
    "activity_delta": schemas.LOG,
    "catalog_lines": ARCHIVE_SCHEMA,
    "log_lines": ARCHIVE_SCHEMA,
}

NEW_YEAR_MS = 1_609_459_200_000


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing partway through."""


def sample_dir(name: str) -> str:
    """Return the path of a sample delivery directory under TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / name)


def song(**values) -> dict:
    """Build a synthetic catalog record matching `make_event()`, with optional field overrides."""
    record = {
        "artist_id": "A1",
        "artist_latitude": None,
        "artist_location": "Oslo",
        "artist_longitude": None,
        "artist_name": "Ann",
        "duration": 200.5,
        "num_songs": 1,
        "song_id": "S1",
        "title": "Alpha",
        "year": 2001,
    }
    assert values.keys() <= record.keys()
    return record | values


def make_event(**values) -> dict:
    """Build a play event for `song()` by a fictional user, with optional field overrides."""
    record = {
        "artist": "Ann",
        "auth": "Logged In",
        "firstName": "Kim",
        "gender": "F",
        "itemInSession": 0,
        "lastName": "Example",
        "length": 200.5,
        "level": "free",
        "location": "Town, XY",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "sessionId": 1,
        "song": "Alpha",
        "status": 200,
        "ts": NEW_YEAR_MS,
        "userAgent": '"Agent/1.0 (Desk; 2)"',
        "userId": "7",
    }
    assert values.keys() <= record.keys()
    return record | values


def to_arrow(records: list, schema: StructType) -> pa.Table:
    """Convert dictionaries or tuples to an Arrow table."""
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, records: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(records, schema), schema)


def make_log_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Create an activity log DataFrame."""
    return make_df(spark, events, schemas.LOG)


def make_catalog_df(spark: SparkSession, songs: list[dict]) -> DataFrame:
    """Create a song catalog DataFrame."""
    return make_df(spark, songs, schemas.CATALOG)


def write_lines(path: Path, lines: list) -> None:
    """Write a feed file, serializing dictionaries as JSON and writing strings unchanged."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in a delivery directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def query_reference_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may use shared CTEs such as `plays` and `songplays`."""
    return _to_tuples(run_sql(data_dir, with_shared_ctes(statement)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    actual_rows = sorted(_to_tuples(actual.cast(expected.schema)), key=_sort_key)
    expected_rows = sorted(_to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Return the final adaptive (AQE) physical plan of a query that has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_and_get_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return get_executed_plan(df)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # Spark evicts skipped stages from the status store first. They read no rows, so are safe to omit.
    stages = filter(
        context.statusTracker().getStageInfo, {s for job in jobs for s in job.stageIds}
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in a query's final stage."""
    return list(to_multiset(df.select(spark_partition_id())).values())


def data_files(directory) -> dict[str, int]:
    """Map the relative path of each data file under a directory to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }


def list_data_folders(table_dir) -> set[str]:
    """Return the relative paths of a table's directories that contain data files."""
    return {str(Path(name).parent) for name in data_files(table_dir)}


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
    return repr(non_floats), repr(rounded_floats)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b

"""Registry of named queries, with reference SQL for those that return exact results.

A query is a function of `(spark, data_dir)` in the `queries` module of one of the packages below.
Its reference SQL is stored under the query's name in that package's `sql` folder, and runs in
DuckDB against views named after the tables of a delivery folder. The SQL favours clarity over speed
and shares no code with the Spark jobs. The tests compare the results of the two implementations.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "maintenance",
    "quality",
    "matching",
    "analytics",
    "similarity",
    "streaming",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for package in QUERY_PACKAGES
        for name, member in vars(import_module(f"playmart.{package}.queries")).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }


def get_sql_definition(query: Query) -> str | None:
    """Return a query's full reference SQL, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `plays` and `songplays`, to a SQL statement."""
    shared_ctes = (files("playmart.plans") / "sql" / "shared_terms.sql").read_text()
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"

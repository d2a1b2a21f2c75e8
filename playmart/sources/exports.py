"""Lossless CSV exports.

Files follow RFC 4180 with a header and `\\n` line endings. Null is an empty field and an empty
string is `""`, as in PostgreSQL, so no null sentinel can collide with a real value.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.sources.scratch import materialize, create_scratch_folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the number of rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, replace: bool = False) -> None:
    """Export `rows` to the folder `path`. Fail if it already exists, unless `replace` is set."""
    writer = rows.write.mode("overwrite" if replace else "errorifexists")
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def write_csv_with_header(rows: DataFrame, header: list[str], path: str) -> None:
    """Export `rows` with the column names in `header`, allowing names that differ only in case."""
    if len({name.lower() for name in header}) < len(header):
        # Such names require a case-sensitive session; use a new one to leave the caller's as is.
        folder = create_scratch_folder(rows.sparkSession, "rows")
        session = rows.sparkSession.newSession()
        session.conf.set("spark.sql.caseSensitive", True)
        rows = session.read.schema(materialize(rows, folder).schema).parquet(
            folder.path
        )
    write_csv(rows.toDF(*header), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema."""
    # Spark reads both an empty field and the `nullValue` string as null. The default is empty,
    # which would also turn `""` into null, so use a random sentinel that occurs in no file.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)

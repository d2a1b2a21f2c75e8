"""Restore text files from an archive table that holds one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.epoch import floor_div
from playmart.operators.unions import union_all
from playmart.schemas import LONG, STRING, schema_of
from playmart.sources import files
from playmart.sources.feeds import CATALOG_FEED, LOG_FEED
from playmart.sources.scratch import create_scratch_folder

ARCHIVE_SCHEMA = schema_of(file_path=STRING, line_no=LONG, line=STRING)

LINES_PER_CHUNK = 50_000


def restore_feeds(*archives: DataFrame) -> str:
    """Restore archived JSON files to a new scratch folder, and return it as an input root."""
    spark = archives[0].sparkSession
    root = create_scratch_folder(spark, "feeds").path
    # An empty archive is valid, but readers fail on a missing feed folder, so always create them.
    for feed in (CATALOG_FEED, LOG_FEED):
        files.make_folder(spark, feed.folder(root))
    restore_files(union_all(archives), root)
    return root


def restore_files(
    archive: DataFrame, root: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write the archived files under `root`, from the executors.

    Large files are split into chunks, so that no task holds more than `lines_per_piece` lines at
    once. Chunks keep the original folder, stem and extension (`day.json`, `day-piece1.json`), so
    glob patterns match them as they would the original. A name that Spark treats as hidden, such
    as `_day.json`, is prefixed with `file`.

    Spark's writers cannot set file names, so this uses Arrow's file systems. Those do not read
    Hadoop's credentials: on an object store, executors need a role or the store's standard
    environment variables, and on HDFS they need libhdfs.
    """
    # Arrow uses `s3` for Hadoop's `s3a` scheme, and takes local paths without a scheme.
    target_uri = files.qualify_path(archive.sparkSession, root).replace(
        "s3a://", "s3://", 1
    )
    target_uri = target_uri.removeprefix("file:")

    def write_chunk(key, lines):
        import posixpath
        import uuid

        import pyarrow as pa
        from pyarrow.fs import FileSystem

        file_path, chunk_index = (value.as_py() for value in key)
        if file_path.startswith("/") or ".." in file_path.split("/"):
            raise ValueError(f"archived path leaves the root: {file_path}")
        file_system, base_path = FileSystem.from_uri(target_uri)
        folder, name = posixpath.split(posixpath.join(base_path, file_path))
        if name.startswith(("_", ".")):
            name = f"file{name}"
        if chunk_index:
            stem, dot, extension = name.partition(".")
            name = f"{stem}-piece{chunk_index}{dot}{extension}"

        # Readers skip dot-prefixed files, so a failed task never exposes a partial file.
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(
                "\n".join([*lines.sort_by("line_no")["line"].to_pylist(), ""]).encode()
            )
        file_system.move(temp_path, f"{folder}/{name}")
        return pa.table({"lines": [lines.num_rows]})

    chunked_lines = archive.withColumn(
        "piece", floor_div(col("line_no") - 1, lines_per_piece)
    )
    line_counts = chunked_lines.groupBy("file_path", "piece").applyInArrow(
        write_chunk, "lines long"
    )
    line_counts.write.format("noop").mode("append").save()

"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum micro-batch size, which bounds how much input a stream reprocesses after a restart.
BYTES_PER_BATCH = 1024**4


def join_path(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_existing_children(
    spark: SparkSession, folder: str, names: list[str]
) -> list[str]:
    """Return the paths of the `names` that exist under `folder`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    existing_names = (
        name for name in names if file_system.exists(hadoop_path.suffix(f"/{name}"))
    )
    return [join_path(folder, name) for name in existing_names]


def folder_values(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the partition values of the `<name>=<value>` folders directly under `folder`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    children = (
        child.getPath().getName() for child in file_system.listStatus(hadoop_path)
    )
    return [
        child.partition("=")[2] for child in children if child.startswith(f"{name}=")
    ]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the non-empty files that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return [
        status.getPath().toString()
        for status in statuses
        if status.isFile() and status.getLen()
    ]


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a folder, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file, creating parent folders as needed."""
    copy_args = (
        *resolve_hadoop_path(spark, path),
        *resolve_hadoop_path(spark, new_path),
    )
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small marker file with `text`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a marker file within its folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a streaming file reader that picks up every file, regardless of modification time.

    A backlog is processed in micro-batches of `files_per_batch` files if set, and of
    `BYTES_PER_BATCH` bytes otherwise.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)

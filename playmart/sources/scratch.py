"""Intermediate results, written to shared storage so that they survive executor loss.

They are deleted when the enclosing `scratch_scope` exits, or otherwise when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import files

_enclosing_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


class ManagedFolder:
    """A new, randomly named directory. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = files.join_path(parent, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Allocate a directory in the enclosing `scratch_scope`, or else in the application directory."""
    return ManagedFolder(
        spark, _enclosing_scope.get() or _get_application_folder(spark), prefix
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "playmart")
        folder.remove_at_exit()
        _application_folders[checkpoint_dir] = folder.path
    return _application_folders[checkpoint_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch directory that this thread allocated inside the block.

    DataFrames built inside the block must be consumed inside it.
    """
    scope = create_scratch_folder(spark, "scope")
    token = _enclosing_scope.set(scope.path)
    try:
        yield
    finally:
        _enclosing_scope.reset(token)
        scope.remove()


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner an accurate size for choosing join strategies.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark, "rows")).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            state_df.sparkSession, "state"
        )
        checkpointed_df = materialize(state_df, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Staging for safely overwriting files with rows computed from those same files."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.sources import files


@dataclass(frozen=True)
class StagingTable:
    """The one staging table of an output, in `<output>.staged/rows`.

    Rows are written there, marked as ready, and handed with their `plan` to `copy_in`. A rewrite
    that ends leaves the table empty. The copy of one that was stopped stays until the next rewrite
    replaces it.
    """

    spark: SparkSession
    output: str
    schema: StructType
    copy_in: Callable[[DataFrame, list | None], None]

    def is_ready(self) -> bool:
        """Return whether fully staged data is waiting to be copied to the output."""
        return files.exists(self.spark, f"{self._path}/_READY")

    def read(self) -> tuple[DataFrame, list | None]:
        """Return the staged rows and their rewrite plan."""
        staged_df = self.spark.read.schema(self.schema).parquet(self._path)
        return staged_df, json.loads(
            files.read_text(self.spark, f"{self._path}/_READY")
        )

    def rewrite(self, df: DataFrame, plan: list | None = None) -> None:
        """Stage `df` and copy it to the output."""
        if self.is_ready():
            raise RuntimeError(
                f"an earlier rewrite of {self.output} must be finished first"
            )
        df.select(*self.schema.names).write.mode("overwrite").parquet(self._path)
        files.write_text(self.spark, f"{self._path}/_DRAFT", json.dumps(plan))
        files.rename(self.spark, f"{self._path}/_DRAFT", f"{self._path}/_READY")
        self.finish()
        # Truncate the staging table: an empty partitioned write produces no data files.
        writer = (
            self.spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._path
        )

    def finish(self) -> None:
        """Copy the staged rows to the output if they are marked as ready."""
        if self.is_ready():
            self.copy_in(*self.read())
            self.give_up()

    def give_up(self) -> None:
        """Clear the ready marker so that the staged rows are ignored."""
        if self.is_ready():
            files.rename(self.spark, f"{self._path}/_READY", f"{self._path}/_DONE")

    def has_leftovers(self) -> bool:
        """Return whether an interrupted rewrite left data in the staging table."""
        return bool(files.matching(self.spark, f"{self._path}/{{part-*,_temporary}}"))

    def strays(self) -> list[str]:
        """List unmanaged paths in the staging directory, which the library never reads or deletes."""
        paths = files.matching(self.spark, f"{self._path.removesuffix('/rows')}/*")
        return [path for path in paths if not path.endswith("/rows")]

    @property
    def _path(self) -> str:
        return f"{files.join_path(self.output)}.staged/rows"

"""Merge-on-read upserts that write only the changed keys."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from playmart.operators.joins import lookup, prefilter
from playmart.schemas import LONG
from playmart.sources import files
from playmart.sources.layouts import Partition
from playmart.sources.tables import ParquetTable

MAX_REVISIONS = 32
# Compact revisions once they exceed both this size and this fraction of the base table.
FOLD_BYTES = 16 * 1024**2
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class MergeOnReadTable:
    """A `base` table plus one directory per revision (upserts and deletes) in `<path>.revisions`.

    The latest revision of a key holds its current rows. The `key` columns must determine the
    partition, and rows with a null in any key column cannot be updated. External readers of the
    base table see changes only after compaction (`fold`), which runs automatically once it is
    cheap relative to the changes. Compact before modifying the base table in any other way.
    Directories of compacted revisions are reused, so there are never more than a few dozen.
    """

    base: ParquetTable
    key: tuple[str, ...]

    def read(self, partitions: list[Partition] | None = None) -> DataFrame:
        """Return the current rows of all or the given partitions; empty before the first write."""
        base_df = self.base.read(partitions if self.base.exists() else [])
        if not (folders := self._revisions()):
            return base_df
        latest_df = self._latest(folders, partitions)
        unchanged_df = lookup(
            base_df, latest_df.select(*self.key), self.key, "left_anti"
        )
        upserts_df = latest_df.where(~col("removed")).drop("removed")
        return unchanged_df.unionByName(upserts_df).select(*base_df.columns)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys without shuffling the rest of the table."""
        return lookup(prefilter(self.read(), keys_df), keys_df, self.key, "left_semi")

    def revise(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert `rows`, replacing all rows with their keys, and delete keys only in `removed`.

        A revision is committed once its write completes. The operation is idempotent.
        """
        rows = self.base.layout.as_stored(rows)
        if not self.base.exists():
            self.base.append(rows)
            return
        changes_df = rows.withColumn("removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias("removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(changes_df)

        spark = self.base.spark
        folders = self._revisions()
        size = sum(
            files.get_folder_size_bytes(spark, folder) for folder in folders.values()
        )
        if size > FOLD_BYTES and size > COMPACTION_RATIO * files.get_folder_size_bytes(
            spark, self.base.path
        ):
            self.fold()
        elif len(folders) > MAX_REVISIONS:
            self._add(self._latest(folders, None))
            self._retire(folders)

    def fold(self) -> None:
        """Compact the revisions into the base table by rewriting the affected partitions."""
        self.base.finish_rewrite()
        if folders := self._revisions():
            partitions = self.base.partitions_of(self._latest(folders, None))
            self.base.rewrite(self.read(partitions), partitions)
            self._retire(folders)

    @property
    def _root(self) -> str:
        return f"{files.join_path(self.base.path)}.revisions"

    def _revisions(self) -> dict[int, str]:
        """Map each active revision number to its directory, oldest first."""
        markers = files.matching(self.base.spark, f"{self._root}/*/_LIVE-*")
        parts = (marker.rpartition("/_LIVE-") for marker in markers)
        return dict(sorted((int(revision), folder) for folder, _, revision in parts))

    def _latest(
        self, folders: dict[int, str], partitions: list[Partition] | None
    ) -> DataFrame:
        metadata_fields = StructField("removed", BooleanType()), StructField(
            "revision", LONG
        )
        reader = self.base.spark.read.schema(
            StructType([*self.base.layout.schema, *metadata_fields])
        )
        changes_df = reader.parquet(*folders.values())
        if partitions is not None:
            changes_df = changes_df.where(self.base.layout.belongs_in(partitions))
        if len(folders) > 1:
            max_revision_df = changes_df.groupBy(*self.key).agg(
                F.max("revision").alias("revision")
            )
            changes_df = lookup(
                changes_df, max_revision_df, max_revision_df.columns, "left_semi"
            )
        return changes_df.drop("revision")

    def _add(self, changes_df: DataFrame) -> None:
        active_revisions = self._revisions()
        used_names = {folder.rpartition("/")[2] for folder in active_revisions.values()}
        folder = f"{self._root}/{next(name for name in map(str, count()) if name not in used_names)}"
        revision = max(active_revisions, default=0) + 1
        revision_df = changes_df.withColumn("revision", lit(revision).cast(LONG))
        revision_df.hint("rebalance").write.mode("overwrite").parquet(folder)
        files.write_text(self.base.spark, f"{folder}/_LIVE-{revision}", "")

    def _retire(self, folders: dict[int, str]) -> None:
        """Deactivate revisions oldest first, so a crash never lets an older one shadow a newer one."""
        for revision, folder in folders.items():
            files.rename(
                self.base.spark, f"{folder}/_LIVE-{revision}", f"{folder}/_RETIRED"
            )

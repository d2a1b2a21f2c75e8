"""Read a delivery folder, which holds the catalog and the log as Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.sources.archive import ARCHIVE_SCHEMA
from playmart.sources.files import join_path, build_stream_reader


@dataclass(frozen=True)
class DeliveryReader:
    """Reads `<folder>/<table>.parquet`, each of which may be a file or a folder of files."""

    spark: SparkSession
    folder: str

    @property
    def catalog(self) -> DataFrame:
        """The song catalog."""
        return self.read("song_catalog", schemas.CATALOG)

    @property
    def log(self) -> DataFrame:
        """The activity log."""
        return self.read("activity_log", schemas.LOG)

    @property
    def catalog_delta(self) -> DataFrame:
        """New and corrected songs received after `catalog`."""
        return self.read("catalog_delta", schemas.CATALOG)

    @property
    def log_delta(self) -> DataFrame:
        """New, late-arriving and redelivered events received after `log`."""
        return self.read("activity_delta", schemas.LOG)

    @property
    def catalog_archive(self) -> DataFrame:
        """The catalog's JSON files, one row per line."""
        return self.read("catalog_lines", ARCHIVE_SCHEMA)

    @property
    def log_archive(self) -> DataFrame:
        """The log's JSON files, one row per line."""
        return self.read("log_lines", ARCHIVE_SCHEMA)

    @property
    def log_stream(self) -> DataFrame:
        """The activity log as a streaming file source."""
        # A streaming source requires a folder or a glob; the braces turn a single name into a glob.
        pattern = join_path(self.folder, "{activity_log.parquet}")
        return build_stream_reader(self.spark).schema(schemas.LOG).parquet(pattern)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema from its files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(join_path(self.folder, f"{table}.parquet"))

"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, struct

from playmart.llm import jaccard, packing, quality, secret_scan
from playmart.llm.batches import sanitize_text
from playmart.operators.ranking import top_k_per_group
from playmart.sources.delivery import DeliveryReader


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents using quality rules calibrated on the `labels` dataset in `data_dir`.

    Each row is evaluated independently, even if its id is null or duplicated.
    """
    return quality.filter_documents(
        docs, DeliveryReader(spark, data_dir).read("labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id are
    deduplicated against each other by exact text match only.
    """
    groups = jaccard.near_duplicate_groups(docs)
    duplicate_ids = groups.where(col("doc_id") != col("component_id")).select(
        _null_safe_id()
    )
    keyed_docs = docs.select(
        _null_safe_id(if_null=sha2(sanitize_text(), 256)), struct("*").alias("row")
    )
    # Duplicate ids are dropped before the shuffle, and the join reuses that partitioning.
    unique_docs = top_k_per_group(keyed_docs, ["name"], ["row.text"], 1)
    return unique_docs.join(duplicate_ids, "name", "left_anti").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    chunks = packing.split_documents(docs)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


def _null_safe_id(if_null: Column | str = "") -> Column:
    """Build a non-null string join key from `doc_id`, so rows with a null id can be joined too."""
    return coalesce(col("doc_id").cast("string"), lit(if_null)).alias("name")

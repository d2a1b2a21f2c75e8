"""Queries that run each operator over its full input table in a corpus directory.

The directory contains `documents`, `labels`, `embeddings` and `pages` as `<name>.parquet`. Queries
return digests in place of large operator outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from playmart.llm import (
    byte_bpe,
    extraction,
    jaccard,
    language_model,
    packing,
    quality,
    search,
    secret_scan,
    token_counts,
)
from playmart.sources.delivery import DeliveryReader
from playmart.sources.scratch import materialize


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for each embedding whose id is divisible by 50."""
    vectors = materialize(
        search.quantize(DeliveryReader(spark, data_dir).read("embeddings"))
    )
    queries = vectors.where(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.build_index(vectors).search(queries, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`.

    Matches of known patterns are also summarized as counts and a digest. A span covers the whole
    pattern match, so an assignment's span includes the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return secret_scan.find_secrets(documents, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.8 on 5-word shingles."""
    return jaccard.near_duplicate_groups(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their positions and checksums."""
    pieces = packing.split_documents(_read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extraction.extract_pages(DeliveryReader(spark, data_dir).read("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules for its language."""
    labels = DeliveryReader(spark, data_dir).read("labels")
    return quality.classify_documents(_read_documents(spark, data_dir), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on an 80% split."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(_read_documents(spark, data_dir), is_holdout)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    encoded = byte_bpe.encode_documents(_read_documents(spark, data_dir))
    hashed = encoded.withColumn("ids_sha256", sha2("ids", 256))
    return byte_bpe.decode_documents(hashed).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 2,048 tokens."""
    return token_counts.count_tokens(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeliveryReader(spark, data_dir).read("documents")

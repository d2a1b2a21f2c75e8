"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack."""

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import stages
from playmart.sources.delivery import DeliveryReader
from playmart.sources.scratch import materialize, create_scratch_folder, scratch_scope

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the `documents` table of a corpus folder.

    Each stage's output is materialized as Parquet in the shared scratch folder for the next stage
    to read. A stage's intermediate tables and scratch input are deleted once its output is written.
    """
    docs = DeliveryReader(spark, sf_dir).read("documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs

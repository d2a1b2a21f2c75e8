"""Entity resolution for artist ids that likely refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from playmart.functions.text import normalize_case_and_whitespace
from playmart.functions.values import is_non_empty
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup


def group_artists_by_shared_name(catalog: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, ignoring case and whitespace.

    Each id is linked only to the minimum id with the same name, so a common name adds just one
    edge per id. `group_id` is the minimum id in the connected component.
    """
    valid_records = catalog.where(is_non_empty("artist_id"))
    artist_names = (
        valid_records.select("artist_id", normalize_case_and_whitespace("artist_name"))
        .toDF("src", "name")
        .where(is_non_empty("name"))
        .distinct()
    )
    min_ids = artist_names.groupBy("name").agg(F.min("src").alias("dst"))
    components = connected_components(lookup(artist_names, min_ids, ["name"])).toDF(
        "artist_id", "group_id"
    )

    non_root_counts = components.groupBy("group_id").agg(count("*").alias("others"))
    artist_groups = (
        valid_records.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    return lookup(artist_groups, non_root_counts, ["group_id"], "left").select(
        "artist_id", "group_id", (coalesce("others", lit(0)) + 1).alias("group_size")
    )

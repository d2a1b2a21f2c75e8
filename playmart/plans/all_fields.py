"""Export plays with every field in the JSON log, including those not in the declared schema."""

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    lit,
    pandas_udf,
    posexplode,
)

from playmart import schemas
from playmart.events import PLAY
from playmart.functions.jsonlines import ANY_FIELDS, parse_lines
from playmart.quality.feed_checks import schema_drift
from playmart.sources import exports


@dataclass(frozen=True)
class Export:
    """A reloaded export. Columns are named by position, since `fields` may differ only in case."""

    fields: list[str]
    rows: DataFrame

    def profile(self) -> DataFrame:
        """Return each field's row, non-null and distinct counts, and whether it is declared."""
        field_names = lit(self.fields).cast("array<string>")
        row_values = array(
            *(col(column).cast("string") for column in self.rows.columns)
        )
        # Zero-count placeholder rows keep every field in the report when the export is empty.
        placeholders = self.rows.sparkSession.range(len(self.fields)).select(
            "id", lit(None), lit(0)
        )
        unpivoted = self.rows.select(
            posexplode(row_values), lit(1).alias("rows")
        ).union(placeholders)
        return (
            unpivoted.groupBy("pos")
            .agg(
                F.sum("rows").alias("plays"),
                count("col").alias("filled"),
                count_distinct("col").alias("distinct_values"),
            )
            .withColumn("field", field_names[col("pos")])
            .withColumn("declared", col("field").isin(schemas.LOG.names))
            .select("field", "declared", "plays", "filled", "distinct_values")
        )


def export_plays(lines: DataFrame, path: str) -> Export:
    """Write the distinct plays in JSON `lines` to a new CSV directory, `path`, and read them back.

    Each top-level field of any complete JSON object becomes a column. `schema_drift` infers the
    types, which takes an extra pass over the lines. Arrays and objects are written as canonical
    JSON, with sorted keys and no null members, so that equal values serialize identically.
    """
    inferred = schema_drift(lines, schemas.LOG).select("field", "inferred_type")
    field_types = dict(sorted(inferred.collect()))
    # The CSV needs at least one column, even if no fields were found.
    output_types = field_types or {"page": "string"}
    columns = (
        _cast_field(*field).alias(f"c{i}")
        for i, field in enumerate(output_types.items())
    )
    # Only reparse lines that contain the page name or a Unicode escape that could encode it.
    candidates = lines.where(col("line").contains(PLAY) | col("line").contains("\\u"))
    text_fields = [field for field in field_types if field_types[field] == "string"]
    records = parse_lines(candidates, ANY_FIELDS, text_fields=text_fields)
    plays = records.where(col("record")["page"] == PLAY).select(*columns).distinct()
    exports.write_csv_with_header(plays, list(output_types), path)
    return Export(
        list(field_types), exports.read_csv(lines.sparkSession, path, plays.schema)
    )


def _cast_field(field: str, column_type: str) -> Column:
    raw_value = col("record")[field]
    is_nested = column_type in ("array", "struct")
    return (
        _canonicalize_json(raw_value) if is_nested else raw_value.try_cast(column_type)
    )


def _canonicalize_json(json_col: Column) -> Column:
    """Canonicalize each Arrow batch's distinct JSON values in a UDF, as Spark has no built-in."""

    def normalize(value):
        if isinstance(value, dict):
            return {
                key: normalize(value[key])
                for key in sorted(value)
                if value[key] is not None
            }
        if isinstance(value, list):
            return [normalize(element) for element in value]
        return int(value) if isinstance(value, float) and value.is_integer() else value

    @pandas_udf("string")
    def canonicalize(batch: pd.Series) -> pd.Series:
        encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
        canonical = {
            value: encode(normalize(json.loads(value)))
            for value in batch.dropna().unique()
        }
        return batch.map(canonical).astype("string")

    return canonicalize(json_col)

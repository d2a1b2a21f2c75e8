"""Check corpus queries against their reference SQL, where a SQL definition exists."""

import duckdb
import pyarrow as pa
import pytest

from playmart.llm import definitions, queries
from tests.support import assert_same_table

SQL_DEFINITIONS = {
    queries.nearest_vectors: definitions.NEAREST_VECTORS,
    queries.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(SQL_DEFINITIONS[query]))
    assert_same_table(query(spark, medium_dir).toArrow(), expected)

"""DuckDB SQL definitions of the corpus queries that can be expressed entirely in SQL."""

from importlib.resources import files

_SQL_DIR = files("playmart.llm") / "sql"

NEAREST_VECTORS = (_SQL_DIR / "nearest_vectors.sql").read_text()
NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text()

"""Text normalization for matching names and titles, and user-agent parsing."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    substr,
    substring_index,
    trim,
    when,
)

from playmart.functions.values import ColumnOrName, as_column, null_if_empty


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    text = as_column(text)
    # The prefix check short-circuits the regex for nearly all JSON lines.
    return ~text.startswith("{") & ~text.rlike(r"(?U)\S")


def normalize_case_and_whitespace(text: ColumnOrName) -> Column:
    """Lowercase text, collapse runs of spaces, tabs and line breaks to one space, and trim."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def normalize_unicode(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Uses a pandas UDF because Spark has no built-in for this."""

    @pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    # ASCII strings are already normalized, so they stay in the JVM.
    text = as_column(text)
    return coalesce(nfc(when(octet_length(text) > length(text), text)), text)


def client_platform(user_agent: ColumnOrName) -> Column:
    """Return the first entry in a user agent's first parenthesized group, or `unknown`."""
    paren_pos = instr(user_agent, "(")
    rest = substr(user_agent, paren_pos + 1)
    entry = substring_index(substring_index(rest, ";", 1), ")", 1)
    is_enclosed = (paren_pos > 0) & (entry != rest)
    return coalesce(when(is_enclosed, null_if_empty(trim(entry))), lit("unknown"))


def matches_glob(path: ColumnOrName, pattern: str) -> Column:
    """Check whether a path matches a glob pattern. The `*` and `?` wildcards do not match `/`."""
    regex = re.escape(pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    return as_column(path).rlike(rf"\A{regex}\z")

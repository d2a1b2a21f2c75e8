"""Tests for data quality checks: schema conformance, table comparison and key audits."""

import math
from dataclasses import replace

import pytest

from playmart.operators import partitioning
from playmart.plans.star import build_star, build_time, select_facts
from playmart.quality import audits, conformance
from playmart.schemas import DOUBLE, LONG, STRING, schema_of
from playmart.sources.scratch import materialize
from tests.support import (
    to_multiset,
    make_catalog_df,
    make_event,
    make_df,
    make_log_df,
    count_rows_per_task,
    song,
)


def test_schema_report_shows_missing_columns_and_type_mismatches(spark):
    rows = [("", math.nan, 1), (" ", None, 2), (None, 1.0, 3)]
    df = make_df(spark, rows, "`a.b` string, x double, n int")
    expected_schema = schema_of(**{"a.b": STRING}, x=DOUBLE, n=LONG, absent=STRING)
    assert to_multiset(
        conformance.build_schema_report(df, expected_schema)
    ) == to_multiset(
        [
            ("a.b", "string", "string", 3, 1, 1),
            ("x", "double", "double", 3, 1, 0),
            ("n", "bigint", "int", 3, 0, 0),
            ("absent", "string", None, 3, 3, 0),
        ]
    )


@pytest.mark.parametrize(
    "columns", ["b long, a string", "a string, b int", "A string, b long"]
)
def test_validate_schema_checks_column_order_types_and_case(spark, columns):
    with pytest.raises(conformance.SchemaMismatchError):
        conformance.validate_schema(
            make_df(spark, [], columns), schema_of(a=STRING, b=LONG), "table"
        )


def test_compare_tables_counts_duplicates_and_distinguishes_null_from_empty(spark):
    actual_df = make_df(
        spark, [(1, "x")] * 3 + [(2, None), (None, None)], "n long, s string"
    )
    expected_df = make_df(spark, [("x", 1), ("", 2), (None, None)], "s string, n long")
    assert to_multiset(
        conformance.compare_tables(actual_df, expected_df)
    ) == to_multiset(
        [("surplus", "x", 1, 2), ("surplus", None, 2, 1), ("missing", "", 2, 1)]
    )
    assert conformance.compare_tables(actual_df, actual_df).isEmpty()
    with pytest.raises(conformance.SchemaMismatchError):
        conformance.compare_tables(actual_df, expected_df.drop("n"))


def test_key_audit_detects_orphan_facts_and_join_fanout(spark):
    log_df = make_log_df(
        spark, [make_event(), make_event(ts=1), make_event(page="Home", level="paid")]
    )
    star = build_star(log_df, make_catalog_df(spark, [song()]))
    report_df = audits.audit_dimension_keys(replace(star, songs=star.songs.limit(0)))
    assert to_multiset(
        report_df.select("dimension", "orphan_facts", "paired_rows")
    ) == to_multiset(
        [("songs", 2, 0), ("artists", 0, 2), ("users", 0, 4), ("time", 0, 2)]
    )


@pytest.mark.parametrize("plays", [2_000, 8_000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, plays):
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_TASK", 1_000)
    log_df = materialize(
        make_log_df(spark, [make_event(ts=ts) for ts in range(plays)]).coalesce(1)
    )
    for keys_df in (
        build_time(log_df),
        select_facts(log_df, make_catalog_df(spark, [song()]), "start_time"),
    ):
        rows_per_task = count_rows_per_task(keys_df)
        assert sum(rows_per_task) == plays and max(rows_per_task) < 400

"""Tests for secret detection and redaction. All credentials here are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import to_multiset

HEX_KEY = "3f9a1c7e5b2d8046af31c9e7b5d20864"
MIXED_KEY = "q7ZxK2mVb9TfLw4RjH8sNc1YdG6pUe3A"


def known_shapes(text: str, group: int = 1) -> list[tuple[int, int, str]]:
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (*match.span(group), kind)
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def scan(spark, texts: list, **options) -> list[list[tuple]]:
    rows = find_secrets(
        with_conflicting_columns(make_documents_df(spark, texts)), **options
    ).collect()
    return [
        list(map(tuple, row.secrets))
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]


@given(st.text("abcdef012", max_size=60), st.integers(1, 25))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(c / window * math.log2(c / window) for c in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_pattern_detection_matches_reference_regexes(spark):
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        " = ",
        ":",
        '"',
        "AKIA",
        "B7" * 8,
        "🙂",
        "\n",
    ]
    parts += [HEX_KEY, "abc", "12345", "f" * 23]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    actual = [
        [s for s in spans if "entropy" not in s[2]] for spans in scan(spark, texts)
    ]
    assert actual == list(map(known_shapes, texts))
    assert {kind for spans in actual for *_, kind in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_spans_use_code_point_offsets_and_break_ties_by_kind(spark):
    (spans,) = scan(spark, [f'🙂 Token = "{HEX_KEY}"'])
    assert spans == [(11, 43, "assign"), (11, 43, "hex"), (11, 43, "entropy_hex")]


def test_detects_random_keys_without_known_pattern(spark):
    rng = random.Random(1)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"] * 100
    texts = [
        f"use {''.join(rng.choices(alphabet, k=36))} here" for alphabet in alphabets
    ]
    assert (
        sum(any(s[:2] == (4, 40) for s in spans) for spans in scan(spark, texts)) >= 196
    )


def test_sliding_window_detects_key_in_long_low_entropy_string(spark):
    (((start, end, kind),),) = scan(spark, ["x" * 5000 + MIXED_KEY + "x" * 5000])
    assert kind == "entropy_base64" and 4990 <= start <= 5000 and 5032 <= end <= 5042


def test_allow_list_suppresses_only_entropy_matches(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "docs/getting-started/v2/quick_jump",
        f"sha256-{MIXED_KEY}",
    ]
    assert scan(spark, non_secrets) == [[]] * len(non_secrets)
    actual = scan(
        spark, [MIXED_KEY, HEX_KEY], allow_list=[*ALLOW_LIST, "q7Z.*", "3f9.*"]
    )
    assert actual == [[], [(0, 32, "hex")]]


def test_handles_edge_case_texts_and_empty_tables(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], generate_text(0, 100_000)]
    assert scan(spark, texts) == [[]] * len(texts)
    assert scan(spark, []) == []


def test_redaction_preserves_rows_and_non_secret_text(spark):
    raw_text = f'token="{HEX_KEY}" é {MIXED_KEY}'
    documents = make_documents_df(
        spark, [raw_text, raw_text, None, "clean", HEX_KEY], [1, 1, 2, None, 3]
    )
    redacted = 'token="[REDACTED]" é [REDACTED]'
    expected = [
        (1, redacted),
        (1, redacted),
        (2, None),
        (None, "clean"),
        (3, "[REDACTED]"),
    ]
    assert to_multiset(
        redact_secrets(documents).select("doc_id", "text")
    ) == to_multiset(expected)


def test_report_spans_full_assignment_but_applies_min_length_to_value(spark, tmp_path):
    expected = {
        "🙂 Password = 'hunter22'": "assign:2:22",
        "api_key=abcde secret:abcdef": "assign:14:27",
        f"token={'f' * 24}": "assign:0:30,hex:6:30",
        "password = short": "",
    }
    make_documents_df(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
    assert [row.n_assign for row in rows] == [1, 1, 1, 0]


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    texts = load_sample_texts(spark, medium_dir)
    rows = queries.secret_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        matches = known_shapes(texts[row.doc_id], group=0)
        base_spans = [f"{kind}:{start}:{end}" for start, end, kind in matches]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            base_spans
        ) == bool(row.spans)

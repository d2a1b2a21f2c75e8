"""Detect and redact credentials in text using pattern matching and entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from playmart.llm.batches import arrow_schema, limit_batch_bytes, sanitize_text

SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
PLACEHOLDER = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A known secret format. The pattern's last capture group is the secret value."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A key alphabet with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign", _ASSIGNMENT_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", 6
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]+)", 24),
)
# Smallest alphabet first. Each threshold is about two standard deviations below the mean entropy
# of random keys.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.45),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.7),
)
# Common false positives: strings that may have high entropy but are not secrets.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[0-9+/_-]+",  # numbers and dates
    r"[A-Za-z][a-z+/_-]+|[A-Z+/_-]+",  # words, slugs and constants
    r"(?:[A-Z]?[a-z]{2,}(?![a-z])|v?[0-9]{1,4}(?![0-9a-z])|[/_-])+",  # identifiers and paths
    r"sha(?:1|256|384|512)-.+",  # integrity digests
    r"(?i:.*(?:example|placeholder|changeme|abcdefgh|01234567).*)",  # placeholders and sequences
)

# Except for assignments, every secret is contained in a match of this pattern.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"


def find_secrets(
    documents: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Set the `secrets` column to the spans of all secrets in `text`, without a shuffle.

    Each span has `start` and exclusive `end` offsets in code points, and a `kind` from
    `SECRET_PATTERNS` or `CHARACTER_CLASSES`. Spans are sorted by start, then by kind in declaration
    order; spans of different kinds may overlap. Candidates that fully match an `allow_list` pattern
    skip entropy detection. Null text has no spans, and all rows and columns are preserved.

    An assignment's span covers only its value. With `whole_matches`, it starts at the key name.
    """
    scanner = _Scanner(allow_list, whole_matches)
    spans_type = arrow_schema(f"spans {SPANS_TYPE}").types[0]

    @arrow_udf(SPANS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(scanner.scan_all(texts)), spans_type)

    limit_batch_bytes(documents.sparkSession)
    return documents.withColumn("secrets", scan_batch(sanitize_text()))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in `text` with `placeholder`, merging overlaps.

    All rows and columns are preserved. Null text and text without secrets are left unchanged.
    """
    scanner = _Scanner(allow_list)

    def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
        parts, position = [], 0
        for start, end, _ in spans:
            if start > position or not parts:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner.scan_all(texts))
        return pa.array(
            [redact(t.as_py(), s) if s else None for t, s in scanned], pa.string()
        )

    limit_batch_bytes(documents.sparkSession)
    return documents.withColumn("text", coalesce(redact_batch(sanitize_text()), "text"))


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over `text`.

    The entropy is log2(n) - sum(c * log2(c)) / n over the window's character counts c. Each step
    changes only two counts, so the sum is updated incrementally.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :]):
        total += terms[counts[incoming] + 1] - terms[counts[incoming]]
        counts[incoming] += 1
        yield (terms[window_size] - total) / window_size
        counts[outgoing] -= 1
        total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]


class _Scanner:
    def __init__(self, allow_list: Sequence[str], whole_matches: bool = False):
        self._reported_group = 0 if whole_matches else 1
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        self._candidate = re.compile(_CANDIDATE_PATTERN)
        self._shapes = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in SECRET_PATTERNS
        ]
        self._runs = [
            (c, re.compile(f"[{c.alphabet}]{{{c.window},}}")) for c in CHARACTER_CLASSES
        ]

    def scan_all(self, texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
        """Return the secret spans of each text. A single-pass regex prefilter skips most texts."""
        mask = pc.match_substring_regex(
            texts, f"{_CANDIDATE_PATTERN}|{_ASSIGNMENT_PATTERN}"
        ).to_pylist()
        return (
            self._scan(t.as_py()) if has_match else []
            for t, has_match in zip(texts, mask)
        )

    def _scan(self, text: str) -> list[tuple[int, int, str]]:
        candidates = [match.span() for match in self._candidate.finditer(text)]
        spans = [
            (*match.span(self._reported_group), rule.kind)
            for rule, pattern in self._shapes
            for region in ([(0, len(text))] if rule.kind == "assign" else candidates)
            for match in pattern.finditer(text, *region)
            if len(match[1]) >= rule.min_length
        ]
        for start, end in candidates:
            if not self._is_allowed(text[start:end]):
                spans += self._random_spans(text, start, end)
        return sorted(spans, key=lambda span: span[0])

    def _random_spans(
        self, text: str, start: int, end: int
    ) -> list[tuple[int, int, str]]:
        kind_by_span = {}
        for character_class, pattern in self._runs:
            for match in pattern.finditer(text, start, end):
                if not self._is_allowed(match[0]):
                    for span_start, span_end in _find_high_entropy_spans(
                        match[0], character_class
                    ):
                        span = (match.start() + span_start, match.start() + span_end)
                        kind_by_span.setdefault(span, character_class.kind)
        return [(*span, kind) for span, kind in kind_by_span.items()]

    def _is_allowed(self, candidate: str) -> bool:
        return any(pattern.fullmatch(candidate) for pattern in self._allowed)


def _find_high_entropy_spans(
    text: str, character_class: CharacterClass
) -> list[list[int]]:
    """Merge high-entropy windows into spans, including gaps and edges shorter than a window."""
    window_size, spans = character_class.window, []
    for start, entropy in enumerate(window_entropies(text, window_size)):
        if entropy >= character_class.min_entropy:
            end = (
                start + window_size
                if len(text) - start >= 2 * window_size
                else len(text)
            )
            if spans and start - spans[-1][1] < window_size:
                spans[-1][1] = end
            else:
                spans.append([start if start >= window_size else 0, end])
    return spans

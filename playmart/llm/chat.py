"""Format conversations as training windows that fit a token budget.

Each turn is rendered as `<turn ROLE>`, a newline, its text, `</turn>` and a newline. Text that
resembles a turn tag is escaped with a backslash after the `<`, even if backslashes are already
present, so that it round-trips exactly. Roles are percent-encoded.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from playmart.llm.batches import map_batches, sanitize_text
from playmart.llm.byte_bpe import RankFile
from playmart.llm.vocabularies import BYTE_BPE_FILE
from playmart.operators.joins import lookup
from playmart.operators.ranking import with_global_row_number
from playmart.sources.scratch import materialize

WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_repeated long, text string,"
    " loss_spans array<struct<start: long, end: long>>, n_tokens long"
)

_CLOSING_TAG = "</turn>\n"
_TURN_PATTERN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"<(?=\\*/?turn)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*/?turn)")


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the history it may repeat.

    Conversations are processed in chunks of `chapter_turns` turns. Each chunk starts a new window.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    chapter_turns: int = 1000

    def __post_init__(self):
        if not 0 <= self.history_turns < self.chapter_turns:
            raise ValueError("the history must be shorter than a chapter")


def format_windows(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    ranks_file: str = BYTE_BPE_FILE,
) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into windows of complete turns.

    Each window starts with `n_repeated` context turns: the system turn, if the conversation opens
    with one, and recent history. `first_turn` is the zero-based conversation index of its first
    new turn. `loss_spans` are code point offsets into `text` covering the text of new assistant
    turns, so that each contributes to the loss once. `n_tokens` exceeds the budget only if a
    single turn plus the system turn does.
    `is_split` flags multi-chunk conversations, which are distributed across tasks. Windows of other
    conversations are contiguous and ordered, so per-conversation processing needs no extra shuffle.

    Null roles and texts become empty strings. Rows are sorted by turn (nulls last), role and text,
    and duplicates are kept. Rows with a null id form one conversation. Other columns are ignored.
    """
    tokenizer = RankFile(ranks_file)

    def build_windows(batch: pa.RecordBatch):
        chunks, windows = batch.to_pylist(), []
        rendered = [
            [_render_turn(turn["role"], turn["text"]) for turn in c["turns"]]
            for c in chunks
        ]
        turn_texts = (
            turn.opening + turn.body + _CLOSING_TAG
            for turns in rendered
            for turn in turns
        )
        count_iter = iter(
            tokenizer.count(pa.array(turn_texts, pa.large_string())).tolist()
        )
        for chunk, turns in zip(chunks, rendered):
            offset = chunk["chapter"] * budget.chapter_turns - chunk["carried"]
            has_system = chunk["has_first"] and turns[0].role == "system"
            token_counts = list(islice(count_iter, len(turns)))
            for context, new in compute_window_spans(
                token_counts, chunk["carried"], has_system, budget
            ):
                indices = [*context, *new]
                metadata = (chunk["conv_id"], offset + new.start, len(context))
                text, loss_spans = _join_turns(
                    [turns[i] for i in indices], len(context)
                )
                windows.append(
                    (*metadata, text, loss_spans, sum(token_counts[i] for i in indices))
                )
        return zip(*windows)

    unsplit_df, split_df = (
        map_batches(df, build_windows, WINDOW_SCHEMA)
        for df in _chunk_conversations(conversations_df, budget)
    )
    # `is_split` is a literal in each union branch, so filtering on it lets Spark prune the other.
    return unsplit_df.withColumn("is_split", lit(False)).union(
        split_df.select("*", lit(True))
    )


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a window into the role and original text of each turn."""
    return [
        (unquote(role), unescape(text)) for role, text in _TURN_PATTERN.findall(window)
    ]


def escape(text: str) -> str:
    """Escape anything in `text` that could be parsed as a turn tag."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _UNESCAPE_PATTERN.sub("<", text)


class _RenderedTurn(NamedTuple):
    """A rendered turn, excluding its closing tag."""

    role: str
    opening: str
    body: str


def compute_window_spans(
    token_counts: list[int], start: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's context and new turn indices, covering each turn from `start` once.

    Window bounds are found by binary search over the prefix sums of the token counts. The budget
    is allocated to the first new turn, then to history, then to further new turns.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    num_system_turns = int(has_system)
    while start < len(token_counts):
        num_pinned = min(num_system_turns, start)
        available_tokens = budget.tokens - prefix_sums[num_pinned]
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        min_start = max(start - budget.history_turns, num_pinned)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_start, start
        )
        # A window containing only the system turn would provide no training signal.
        min_end = min(max(start, num_system_turns) + 1, len(token_counts))
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            min_end,
        )
        yield [*range(num_pinned), *range(history_start, start)], range(start, end)
        start = end


def _render_turn(role: str, text: str) -> _RenderedTurn:
    return _RenderedTurn(role, f"<turn {quote(role)}>\n", escape(text))


def _join_turns(
    turns: list[_RenderedTurn], num_context_turns: int
) -> tuple[str, list[tuple[int, int]]]:
    parts, loss_spans, length = [], [], 0
    for i, turn in enumerate(turns):
        start = length + len(turn.opening)
        if i >= num_context_turns and turn.role == "assistant":
            loss_spans.append((start, start + len(turn.body)))
        parts += (turn.opening, turn.body, _CLOSING_TAG)
        length = start + len(turn.body) + len(_CLOSING_TAG)
    return "".join(parts), loss_spans


def _chunk_conversations(
    conversations_df: DataFrame, budget: WindowBudget
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of single-chunk and multi-chunk conversations as separate DataFrames.

    Each row holds a chunk's sorted `turns`. The first `carried` are copied from earlier chunks.
    """
    chunk_size = budget.chapter_turns
    turns_df = conversations_df.select(
        col("conv_id").isNull().alias("unnamed"),
        coalesce(col("conv_id").cast("long"), lit(0)).alias("name"),
        struct(
            col("turn").isNull().alias("last"),
            "turn",
            sanitize_text("role"),
            sanitize_text("text"),
        ).alias("turn"),
    )
    join_keys = ["unnamed", "name"]
    long_keys_df = materialize(
        turns_df.groupBy(*join_keys)
        .count()
        .where(col("count") > chunk_size)
        .drop("count")
    )
    # Short conversations fit in a single chunk, so they need no row numbering.
    short_df = lookup(turns_df, long_keys_df, join_keys, "left_anti")
    short_df = short_df.withColumns({"chapter": lit(0), "place": lit(0)})

    numbered_df = with_global_row_number(
        lookup(turns_df, long_keys_df, join_keys, "left_semi"), [*join_keys, "turn"]
    )
    bounds_df = numbered_df.groupBy(*join_keys).agg(
        F.min("position").alias("origin"),
        expr(f"(count(*) - 1) div {chunk_size}").alias("final"),
    )
    turn_index = col("position") - col("origin")
    chunk_index = expr(f"(position - origin) div {chunk_size}")
    is_system = (turn_index == 0) & (col("turn.role") == "system")
    is_history = turn_index % chunk_size >= chunk_size - budget.history_turns
    last_chunk = (
        when(is_system, col("final"))
        .when(is_history, chunk_index + 1)
        .otherwise(chunk_index)
    )
    exploded_df = (
        lookup(numbered_df, bounds_df, join_keys)
        .withColumn(
            "chapter", explode(sequence(chunk_index, least(last_chunk, "final")))
        )
        .select(*join_keys, "turn", "chapter", turn_index.alias("place"))
    )
    conv_id = when(~col("unnamed"), col("name")).alias("conv_id")
    aggregates = (
        count_if(col("place") < chunk_size * col("chapter")).alias("carried"),
        (F.min("place") == 0).alias("has_first"),
        sort_array(collect_list("turn")).alias("turns"),
    )
    return tuple(
        df.groupBy(conv_id, "chapter").agg(*aggregates)
        for df in (short_df, exploded_df)
    )

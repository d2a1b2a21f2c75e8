"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Uses only built-in DataFrame functions, with no Python UDFs.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from playmart.llm.batches import sanitize_text
from playmart.operators.joins import lookup, prefilter
from playmart.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a ratio between 0 and 1, where higher values suggest lower quality.
RULES = {
    "symbols": "n_symbols / word_chars",
    "non_letters": "n_non_letters / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "1 - n_words / word_chars",
    "short_words": "n_words / word_chars",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of grid steps for candidate cutoffs. This bounds the size of every window partition below.
_EXCESS_STEPS = 1000


@dataclass(frozen=True)
class RiskConfig:
    """Risk limits and calibration settings for the quality rules.

    With probability `confidence`, in all strata simultaneously, the rules reject at most
    `max_false_rejection` of the good documents that pass the base check. Labels are split into
    `folds` folds: one fits the cutoffs and the rest certify them. `loss_ratio` is the cost of a
    false rejection relative to a false acceptance.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    folds: int = 4
    loss_ratio: float = 3.0


def classify_documents(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return each row's base signals from `compute_text_signals`, plus `kept` and `worst_rule`.

    `labels` has `doc_id` and `quality` (1 good, 0 bad). Cutoffs are fitted on a training split of
    the labels, then relaxed per stratum until they pass an exact binomial test on the holdout
    split, with a Bonferroni correction across strata. Strata with too few labels to test are
    pooled. Where no cutoff can be certified, for example without labels, only the base check
    applies. `worst_rule` names the rule that rejected the row, if any.

    A null stratum is treated as a separate stratum. Null labels are ignored and conflicting labels
    count as bad. Duplicate rows are each classified, but are deduplicated for calibration.
    """
    signals = materialize(compute_text_signals(documents, stratum_col))
    classified = _with_verdicts(signals, signals, labels, risk)
    return classified.select(
        "doc_id", *BASE_COLUMNS, "base_failed", "kept", "worst_rule"
    )


def filter_documents(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Return the rows that `classify_documents` marks as `kept`, with all input columns.

    The rules are calibrated on the labelled rows first and then applied during the table scan, so
    no text is shuffled or materialized. Rows with duplicate or null ids are evaluated individually.
    """
    label_ids = labels.select(
        col("doc_id").try_cast(documents.schema["doc_id"].dataType)
    )
    labelled = prefilter(
        documents.select("doc_id", "text", stratum_col), label_ids.toDF("doc_id")
    )
    calibration_signals = materialize(compute_text_signals(labelled, stratum_col))
    # The generator prevents the optimizer from inlining the signal expressions into the filter.
    signals = _with_signals(documents, stratum_col).select(inline(array(struct("*"))))
    return (
        _with_verdicts(signals, calibration_signals, labels, risk)
        .where("kept")
        .select("row.*")
    )


def _with_verdicts(
    signals: DataFrame,
    calibration_signals: DataFrame,
    labels: DataFrame,
    risk: RiskConfig,
) -> DataFrame:
    """Classify `signals` with rules fitted on `calibration_signals`, covering all labelled rows."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    labelled = materialize(
        calibration_signals.where(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    is_train = pmod(xxhash64("doc_id"), lit(risk.folds)) == 0

    worst = _worst_rule(propose_cutoffs(labelled.where(is_train), risk.loss_ratio))
    holdout = labelled.where(~is_train).select(
        "stratum", "good", worst["excess"].alias("excess")
    )
    slacks, pooled_slack = certify_slacks(holdout, risk)

    fails_rule = worst["excess"] > coalesce("slack", lit(pooled_slack))
    is_rejected = when(col("base_failed"), False).otherwise(fails_rule)
    return lookup(signals, slacks, ["stratum"], "left").select(
        "*",
        (~col("base_failed") & ~is_rejected).alias("kept"),
        when(is_rejected, worst["rule"]).alias("worst_rule"),
    )


def compute_text_signals(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute quality signals over each document's full text, ignoring unrelated columns.

    Words are separated by spaces, tabs and line breaks; null text has no words. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered
    by a repeated trigram. `base_failed` flags texts with fewer than 50 words, or with more than
    half of their words repeated.
    """
    return _with_signals(documents, stratum_col).drop("row")


def _with_signals(documents: DataFrame, stratum_col: str) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    # Encode the stratum as JSON so that null becomes a regular join key.
    stratum_key = to_json(array(stratum_col)).alias("stratum")
    sanitized = documents.select(
        "doc_id", stratum_key, sanitize_text(), struct("*").alias("row")
    )
    tokenized = sanitized.withColumns(
        {
            "words": array_remove(
                split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
            ),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("triples")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    }
    # Keep each array in its own column, since Spark would recompute an inlined one per element.
    keyed = tokenized.withColumn("keys", _trigram_keys(words))
    signals = keyed.withColumn(
        "triples", _candidate_duplicate_trigrams(words, col("keys"))
    ).select(
        "doc_id",
        "stratum",
        "row",
        *(n.cast("long").alias(signal) for signal, n in counts.items())
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def propose_cutoffs(labelled: DataFrame, loss_ratio: float) -> dict[str, float]:
    """Return the cutoff that maximizes each rule's gain, omitting rules with no positive gain.

    Each cutoff is the midpoint between the lowest rejected value and the highest accepted value.
    """
    bins = (
        ceil(_EXCESS_STEPS * expr(ratio)).alias(rule) for rule, ratio in RULES.items()
    )
    histogram = (
        labelled.select("good", *bins)
        .unpivot("good", list(RULES), "rule", "step")
        .groupBy("rule", "step")
        .agg(F.sum(when(col("good"), -loss_ratio).otherwise(1)).alias("gain"))
    )
    window = Window.partitionBy("rule").orderBy(desc("step"))
    midpoint = (col("step") - 1 + lead("step").over(window)) / (2 * _EXCESS_STEPS)
    candidates = histogram.select(
        "rule", F.sum("gain").over(window).alias("gain"), midpoint.alias("cutoff")
    )
    eligible = candidates.where((col("gain") > 0) & col("cutoff").isNotNull())
    return dict(
        eligible.groupBy("rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"])
        .collect()
    )


def certify_slacks(holdout: DataFrame, risk: RiskConfig) -> tuple[DataFrame, int]:
    """Return the lowest-cost certified `slack` per large `stratum` and for the pooled small strata.

    Each `holdout` row has a boolean `good` label and is rejected if its `excess` is above the
    slack. Rejections grow monotonically as slack decreases, so fixed-sequence testing (loosest to
    tightest, stopping at the first failure) needs no multiple-testing correction within a stratum.
    Any slack before that failure may be selected.
    """
    counts = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    histogram = materialize(holdout.groupBy("stratum", "excess").agg(*counts))
    sample_sizes = histogram.groupBy("stratum").agg(F.sum("good").alias("size"))
    alpha = (1 - risk.confidence) / (sample_sizes.count() + 1)
    min_size = math.log(alpha) / math.log1p(-risk.max_false_rejection)
    pooled = (
        lookup(histogram, sample_sizes, ["stratum"])
        .groupBy(
            when(col("size") >= min_size, col("stratum")).alias("stratum"), "excess"
        )
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    window = Window.partitionBy("stratum").orderBy(desc("excess"))
    good_rejected, bad_rejected = (
        F.sum(name).over(window) - col(name) for name in ("good", "bad")
    )
    # As in `propose_cutoffs`, place the relaxed cutoff midway to the lowest rejected value.
    midpoint = floor(
        (col("excess") + lag("excess", default=_EXCESS_STEPS).over(window)) / 2
    )
    candidate = struct(
        (risk.loss_ratio * good_rejected - bad_rejected).alias("cost"),
        when(col("excess") > 0, midpoint).otherwise(0).alias("slack"),
        good_rejected.alias("lost"),
    )
    strata = (
        pooled.withColumn("option", candidate)
        .groupBy("stratum")
        .agg(
            collect_list("option").alias("options"),
            max_allowed_rejections(
                F.sum("good"), risk.max_false_rejection, alpha
            ).alias("tolerated"),
        )
    )
    certified = F.filter(
        "options", lambda candidate: candidate["lost"] <= col("tolerated")
    )
    slack = when(col("tolerated") < 0, _EXCESS_STEPS).otherwise(
        array_min(certified)["slack"]
    )
    slacks = materialize(strata.select("stratum", slack.alias("slack")))
    pooled_row = slacks.where(col("stratum").isNull()).first()
    return slacks, pooled_row.slack if pooled_row else _EXCESS_STEPS


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With at most k rejections, the exact upper confidence bound on the true rate is below `rate`.
    """

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc["tail"] + exp(acc["log_term"])
        next_log_term = acc["log_term"] + log(
            (trials - k) / (k + 1) * rate / (1 - rate)
        )
        return make_state(
            next_log_term, tail, when(tail <= alpha, k).otherwise(acc["k"])
        )

    def make_state(log_term: Column, tail: Column, k: Column) -> Column:
        return struct(
            log_term.alias("log_term"), tail.alias("tail"), k.cast("long").alias("k")
        )

    initial = make_state(trials * math.log1p(-rate), lit(0.0), lit(-1))
    return aggregate(sequence(lit(0), floor(trials * rate)), initial, add_term)["k"]


def _worst_rule(cutoffs: dict[str, float]) -> Column:
    """Return the `rule` with the largest `excess`, scaled to grid steps from its cutoff to 1."""

    def make_entry(excess: Column, rule: str) -> Column:
        return struct(
            ceil(_EXCESS_STEPS * excess).alias("excess"), lit(rule).alias("rule")
        )

    entries = (
        make_entry((expr(RULES[rule]) - cutoff) / (1 - cutoff), rule)
        for rule, cutoff in cutoffs.items()
    )
    return array_max(array(make_entry(lit(0.0), ""), *entries))


def _trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys: the hash in the high 32 bits, the start index in the low 32."""

    def make_key(word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(word, words[start + 1], words[start + 2]), 32) + start

    return sort_array(transform(_drop_last(words, 2), make_key))


def _candidate_duplicate_trigrams(words: Column, keys: Column) -> Column:
    """Return the trigrams with a repeated hash, sorted by `text` so duplicates are adjacent."""

    def make_trigram(start: Column) -> Column:
        text = array_join(F.slice(words, start + 1, 3), " ")
        return struct(text.alias("text"), start.alias("start"))

    def pair_if_same_hash(key: Column, index: Column) -> Column:
        next_key = keys[index + 1]
        return when(shiftright(key.bitwiseXOR(next_key), 32) == 0, array(key, next_key))

    colliding_keys = flatten(
        array_compact(transform(_drop_last(keys, 1), pair_if_same_hash))
    )
    starts = transform(
        array_distinct(colliding_keys),
        lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
    )
    return sort_array(transform(starts, make_trigram))


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, greatest(size(values) - count, lit(0)))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        following = get(trigrams, index + 1)
        return (trigram["text"] == previous["text"]) | (
            trigram["text"] == following["text"]
        )

    starts = F.filter(trigrams, is_duplicate)["start"]
    word_indices = transform(starts, lambda start: array(start, start + 1, start + 2))
    return size(array_distinct(flatten(word_indices)))

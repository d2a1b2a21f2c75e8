"""Score texts with a hierarchical Pitman-Yor bigram model trained on the corpus.

In Chinese restaurant process terms, each context word has a restaurant whose dishes are the words
that follow it. Each table adds a customer to the shared root restaurant, whose base distribution is
uniform over the vocabulary plus one unknown word. The empty string is both the end-of-text token
and the context of a text's first token.

The model is fully distributed: *blocks* hold texts, *buckets* hold words and *shards* hold bigrams.
Bigrams are hash-partitioned on both words to avoid skew from frequent contexts. Each Gibbs sweep
samples the bigram table counts in the shards, shuffles them, and then samples the root table counts
in the buckets. A bigram that occurs once has exactly one table and is excluded from sampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from playmart.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    invert_permutation,
    mix64,
    sum_by_group,
)
from playmart.llm.batches import sanitize_text
from playmart.llm.parcels import (
    Inbox,
    ReceivedMessages,
    MessageBatch,
    filter_by_topic,
    sum_amounts_by_topic,
    gather,
    keep,
    process_messages,
    relay_messages,
    scatter,
    materialize_messages,
)
from playmart.llm.payloads import pack, pack_each
from playmart.llm.seating import PitmanYor, derive_keys
from playmart.llm.words import (
    IndexedWords,
    read_block_documents,
    shuffle_vocabularies,
    split_lower_case,
    store_blocks,
    unpack_rows,
    unpack_words,
    word_buckets,
    word_hashes,
)
from playmart.operators.unions import union_all
from playmart.sources.scratch import materialize

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


@dataclass(frozen=True)
class SamplerConfig:
    """Priors and Gibbs sampler settings. Predictions are averaged over the last `samples` sweeps."""

    contexts: PitmanYor = PitmanYor(discount=0.9, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.7, strength=10.0)
    sweeps: int = 5
    samples: int = 3
    seed: int = 0
    tokens_per_shard: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.samples <= self.sweeps:
            raise ValueError("there must be between one sample and one for each sweep")

    @property
    def sampled(self) -> range:
        """Indices of the sweeps that are averaged. Sweep 0 is the initialization."""
        return range(self.sweeps - self.samples + 1, self.sweeps + 1)


def score_documents(
    documents: DataFrame, held_out: Column, config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score every row.

    Texts are split on spaces, tabs and line breaks, with ASCII letters lowercased and an end-of-text
    token appended. Each output row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, and:

    - `base_score`: log10 probability under a unigram model with add-0.5 smoothing;
    - `score`: log10 probability under the model's predictions, averaged over the samples;
    - `perplexity`: 10 ** (-score / n_tokens).

    Null text is treated as empty, and a null `held_out` as false. Duplicate rows each count, null
    ids are passed through, and other columns are ignored. With no training rows, every token is
    unknown and scores are 0. Results do not depend on the partitioning.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    blocks = store_blocks(
        documents.select("doc_id", is_held_out, sanitize_text()), _tokenize
    )
    steps = _SamplerSteps(
        config, blocks.word_buckets, blocks.positions // config.tokens_per_shard + 1
    )

    indexed_words = materialize(shuffle_vocabularies(blocks, steps.number_words))
    word_ids = filter_by_topic(indexed_words, "ids")
    bigram_counts = materialize_messages(
        relay_messages(
            relay_messages(word_ids, steps.send_pairs, blocks.table), steps.count_pairs
        )
    )
    lexicon = materialize_messages(
        relay_messages(
            filter_by_topic(bigram_counts, "tallies").union(
                filter_by_topic(indexed_words, "keys")
            ),
            steps.count_words,
        )
    )
    corpus_totals = sum_amounts_by_topic(lexicon)

    states, root_history = [], []
    for sweep in range(config.sweeps + 1):
        root_stats = (
            root_history[-1]
            if root_history
            else _RootStats(corpus_totals["tokens"], corpus_totals["lexicon"], 0, 0)
        )
        sample_bigram_tables = partial(steps.seat_pairs, sweep, root_stats)
        repeated = filter_by_topic(bigram_counts, "repeated")
        if sweep:
            table_counts = relay_messages(
                filter_by_topic(states[-1], f"totals {sweep - 1}"),
                sample_bigram_tables,
                repeated,
            )
        else:
            table_counts = relay_messages(repeated, sample_bigram_tables)
        states.append(
            materialize(
                relay_messages(
                    table_counts, partial(steps.seat_root, sweep, root_stats), lexicon
                )
            )
        )
        totals = sum_amounts_by_topic(states[-1])
        root_history.append(
            root_stats._replace(customers=totals["customers"], tables=totals["tables"])
        )

    previous_totals = union_all(
        [filter_by_topic(states[s - 1], f"totals {s - 1}") for s in config.sampled]
    )
    samples = [filter_by_topic(states[s], f"sample {s}") for s in config.sampled]
    word_requests = word_ids.withColumns(
        {"receiver": col("sender"), "sender": col("receiver")}
    )
    responses = [
        word_ids,
        relay_messages(
            previous_totals,
            partial(steps.answer_pairs, root_history),
            filter_by_topic(bigram_counts, "repeated", "asked"),
        ),
        relay_messages(
            union_all([word_requests, *samples]), steps.answer_words, lexicon
        ),
    ]
    scores = process_messages(
        union_all(responses),
        partial(steps.score, root_history),
        _SCORE_SCHEMA,
        blocks.table,
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


class _RootStats(NamedTuple):
    """Training corpus size, and the root's customer and table counts after a sweep."""

    tokens: int
    words: int
    customers: int
    tables: int


@dataclass(frozen=True)
class _SamplerSteps:
    """Message handlers for blocks, buckets and shards, listed in execution order.

    Word id i is stored at index i // buckets of bucket i % buckets.
    """

    settings: SamplerConfig
    buckets: int
    shards: int

    def number_words(
        self, bucket: int, messages: ReceivedMessages, requested_words: IndexedWords
    ) -> Iterator[MessageBatch]:
        """Assign an id to each word in a bucket and store the word's RNG key."""
        yield keep(
            bucket,
            "keys",
            pack(word_hashes(requested_words.vocabulary).astype(np.uint32)),
        )
        word_ids = np.arange(len(requested_words.vocabulary)) * self.buckets + bucket
        yield messages.answer(bucket, "ids", requested_words.texts, word_ids)

    def send_pairs(self, block_id: int, inbox: Inbox) -> Iterator[MessageBatch]:
        """Send a block's distinct bigrams and their training counts to the shards."""
        block = _Block(inbox, self.buckets, self.shards)
        is_training = np.repeat(~block.held_out, block.tokens.lengths)
        counts = sum_by_group(block.pair_slots, is_training, len(block.dishes))
        contexts = block.ids[block.contexts]
        next_words = block.ids[block.dishes]
        yield scatter(block_id, "pairs", block.shards, contexts, next_words, counts)

    def count_pairs(self, shard: int, inbox: Inbox) -> Iterator[MessageBatch]:
        """Store a shard's repeated bigrams and lookup requests, and send per-word counts to buckets."""
        (contexts, lengths), (next_words, _), (counts, _) = inbox["pairs"].open()
        unique_keys, inverse = np.unique(
            _pair_keys(contexts, next_words), return_inverse=True
        )
        unique_indices = np.empty(len(unique_keys), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        contexts = contexts[unique_indices]
        next_words = next_words[unique_indices]
        counts = sum_by_group(inverse, counts, len(unique_keys))

        repeated = np.flatnonzero(counts > 1)
        repeated = repeated[np.lexsort((next_words[repeated], contexts[repeated]))]
        word_ids, *word_indices = _build_pair_index(
            contexts[repeated], next_words[repeated]
        )
        yield keep(shard, "repeated", pack(word_ids, *word_indices, counts[repeated]))
        positions = np.zeros(len(counts), np.int64)
        positions[repeated] = np.arange(len(repeated))
        capped_counts = Ragged(np.minimum(counts, 2)[inverse], lengths)
        requests = pack_each(
            capped_counts,
            Ragged(positions[inverse], lengths).where(capped_counts.values == 2),
        )
        yield MessageBatch(
            np.full(len(requests), shard), inbox["pairs"].senders, "asked", requests
        )

        word_ids, context_indices, next_word_indices = _build_pair_index(
            contexts, next_words
        )
        aggregations = (
            (next_word_indices, counts),
            (context_indices, counts == 1),
            (next_word_indices, counts == 1),
        )
        yield self._tell_words(shard, "tallies", word_ids, aggregations)

    def count_words(self, bucket: int, inbox: Inbox) -> Iterator[MessageBatch]:
        """Sum a bucket's word counts and its singleton bigram counts by context and by next word."""
        (keys,) = inbox["keys"].columns()
        word_ids, *partial_counts = inbox["tallies"].columns()
        counts, *singleton_counts = (
            sum_by_group(word_ids // self.buckets, column, len(keys))
            for column in partial_counts
        )
        vocab_size = np.count_nonzero(counts)
        yield keep(bucket, "lexicon", pack(keys, counts, *singleton_counts), vocab_size)
        yield keep(bucket, "tokens", amount=counts.sum())

    def seat_pairs(
        self, sweep: int, root_stats: _RootStats, shard: int, inbox: Inbox
    ) -> Iterator[MessageBatch]:
        """Sample table counts for a shard's repeated bigrams and send per-word sums to the buckets."""
        word_ids, contexts, next_words, _ = inbox["repeated"].columns()
        table_counts = self._pair_tables(sweep, root_stats, inbox)
        yield self._tell_words(
            shard,
            "tables",
            word_ids,
            ((contexts, table_counts), (next_words, table_counts)),
        )

    def seat_root(
        self, sweep: int, root_stats: _RootStats, bucket: int, inbox: Inbox
    ) -> Iterator[MessageBatch]:
        """Sum a bucket's bigram tables into root customers, sample root tables and reply to shards."""
        keys, _, context_tables, customer_counts = inbox["lexicon"].columns()
        shard_counts = (
            inbox["tables"].open() or [Ragged(*np.zeros((2, 0), np.int64))] * 3
        )
        (word_ids, lengths), (tables_by_context, _), (tables_by_next_word, _) = (
            shard_counts
        )
        word_indices = word_ids // self.buckets
        prior = self.settings.root
        context_tables += sum_by_group(word_indices, tables_by_context, len(keys))
        customer_counts += sum_by_group(word_indices, tables_by_next_word, len(keys))
        if sweep:
            new_table_weights = prior.draw_appeal(
                np.array([root_stats.tables]), self._keys(np.zeros(1), sweep, 0)
            )
            weights = np.full(len(keys), new_table_weights[0] / (root_stats.words + 1))
            table_counts = prior.draw_tables(
                customer_counts, weights, self._keys(keys, sweep, 1)
            )
        else:
            table_counts = prior.first_tables(customer_counts)

        state = (context_tables, customer_counts, table_counts)
        indices = Ragged(word_indices, lengths)
        yield inbox["tables"].answer(bucket, f"totals {sweep}", indices, keys, *state)
        yield keep(bucket, f"sample {sweep}", pack(*state))
        yield keep(bucket, "customers", amount=customer_counts.sum())
        yield keep(bucket, "tables", amount=table_counts.sum())

    def answer_pairs(
        self, root_history: list[_RootStats], shard: int, inbox: Inbox
    ) -> Iterator[MessageBatch]:
        """Send blocks each bigram's count and its tables beyond the first, summed over samples."""
        *_, counts = inbox["repeated"].columns()
        extra_tables = sum(
            self._pair_tables(s, root_history[s - 1], inbox) - 1
            for s in self.settings.sampled
        )
        (indices, lengths), (positions, _) = inbox["asked"].open()
        # Indices 0 and 1 are shared by all bigrams with a training count of 0 and 1, respectively.
        indices[indices == 2] = 2 + positions
        lookup_columns = np.append([0, 1], counts), np.append([0, 0], extra_tables)
        yield inbox["asked"].answer(
            shard, "pair seating", Ragged(indices, lengths), *lookup_columns
        )

    def answer_words(self, bucket: int, inbox: Inbox) -> Iterator[MessageBatch]:
        """Send blocks each requested word's count and its sampler state in every sample."""
        ((word_ids, lengths),) = inbox["ids"].open()
        _, counts, *_ = inbox["lexicon"].columns()
        samples = (
            inbox[f"sample {sweep}"].columns() for sweep in self.settings.sampled
        )
        state_columns = (column for sample in samples for column in sample)
        indices = Ragged(word_ids // self.buckets, lengths)
        yield inbox["ids"].answer(
            bucket, "word seating", indices, counts, *state_columns
        )

    def score(self, root_history: list[_RootStats], _: int, inbox: Inbox):
        """Average a block's bigram probabilities over samples and sum their logs per document."""
        block = _Block(inbox, self.buckets, self.shards)
        config = self.settings
        corpus_stats = root_history[0]
        counts, *state_columns = gather(inbox["word seating"], block.buckets)
        customer_counts, extra_tables = gather(inbox["pair seating"], block.shards)
        # Predictions are linear in the bigram's table count, so its mean can be used for every sample.
        mean_tables = np.minimum(customer_counts, 1) + extra_tables / config.samples
        prob_sums = np.zeros(len(customer_counts))
        for i, sweep in enumerate(config.sampled):
            context_tables, *root_counts = state_columns[3 * i : 3 * i + 3]
            parent_probs = self._root_probability(*root_counts, root_history[sweep])[
                block.dishes
            ]
            context_totals = counts[block.contexts], context_tables[block.contexts]
            prob_sums += config.contexts.predict(
                customer_counts, mean_tables, *context_totals, parent_probs
            )

        unigram_log_probs = np.log10(
            (counts + 0.5) / (corpus_stats.tokens + 0.5 * (corpus_stats.words + 1))
        )
        tokens = block.tokens
        starts = block.tokens.offsets[:-1]
        return (
            block.doc_ids,
            block.held_out,
            tokens.lengths,
            tokens.total(counts[tokens.values] > 0),
            np.full(len(starts), corpus_stats.tokens),
            np.add.reduceat(unigram_log_probs[tokens.values], starts),
            np.add.reduceat(
                np.log10(prob_sums / config.samples)[block.pair_slots], starts
            ),
        )

    def _pair_tables(
        self, sweep: int, root_stats: _RootStats, inbox: Inbox
    ) -> np.ndarray:
        """Sample table counts for a shard's repeated bigrams, given the last sweep's `root_stats`."""
        word_ids, contexts, next_words, counts = inbox["repeated"].columns()
        prior = self.settings.contexts
        if sweep == 0 or len(counts) == 0:
            return prior.first_tables(counts)
        totals = gather(inbox[f"totals {sweep - 1}"], word_ids % self.buckets)
        keys, context_tables, *root_counts = totals
        new_table_weights = prior.draw_appeal(
            context_tables, self._keys(keys, sweep, 2)
        )
        weights = (
            new_table_weights[contexts]
            * self._root_probability(*root_counts, root_stats)[next_words]
        )
        bigram_keys = self._keys(_pair_keys(keys[contexts], keys[next_words]), sweep, 3)
        return prior.draw_tables(counts, weights, bigram_keys)

    def _root_probability(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        root_stats: _RootStats,
    ):
        uniform_prob = 1 / (root_stats.words + 1)
        return self.settings.root.predict(
            customer_counts,
            table_counts,
            root_stats.customers,
            root_stats.tables,
            uniform_prob,
        )

    def _tell_words(
        self, shard: int, topic: str, word_ids: np.ndarray, aggregations
    ) -> MessageBatch:
        columns = [
            sum_by_group(indices, values, len(word_ids))
            for indices, values in aggregations
        ]
        return scatter(shard, topic, word_ids % self.buckets, word_ids, *columns)

    def _keys(self, keys: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        return derive_keys(derive_keys(keys, self.settings.seed), 4 * sweep + stream_id)


class _Block:
    """A block's tokenized texts and distinct bigrams, as vocabulary indices sorted by word id."""

    def __init__(self, inbox: Inbox, num_buckets: int, num_shards: int):
        documents = read_block_documents(inbox)
        self.doc_ids = documents["doc_id"]
        self.held_out = documents["held_out"].to_numpy(zero_copy_only=False)
        self.tokens = unpack_rows(inbox["texts"])
        self.buckets = word_buckets(unpack_words(inbox["vocabulary"]), num_buckets)
        (self.ids,) = gather(inbox["ids"], self.buckets)

        id_order = np.argsort(self.ids)
        ranks = invert_permutation(id_order)[self.tokens.values]
        # Each text is preceded by an end-of-text token, which is the context of its first token.
        bigrams, self.pair_slots = np.unique(
            np.roll(ranks, 1) << 32 | ranks, return_inverse=True
        )
        self.contexts = id_order[bigrams >> 32]
        self.dishes = id_order[bigrams & 0xFFFFFFFF]
        keys = _pair_keys(self.ids[self.contexts], self.ids[self.dishes])
        self.shards = (mix64(keys) % np.uint64(num_shards)).astype(np.int64)


def _tokenize(texts: pa.Array) -> IndexedWords:
    vocabulary, indices = split_lower_case(texts)
    indices_with_eos = np.insert(indices.values, indices.offsets[1:], len(vocabulary))
    eos_token = pa.array([""], vocabulary.type)
    return IndexedWords(
        pa.concat_arrays([vocabulary, eos_token]),
        Ragged(indices_with_eos, indices.lengths + 1),
    )


def _pair_keys(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per bigram. Keys are unique for ids below 2**31 and may collide otherwise."""
    return contexts.astype(np.uint64) * GOLDEN_GAMMA + next_words.astype(np.uint64)


def _build_pair_index(
    contexts: np.ndarray, next_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode bigrams as (distinct word ids, context indices, next-word indices)."""
    word_ids, indices = np.unique(
        np.concatenate([contexts, next_words]), return_inverse=True
    )
    return word_ids, indices[: len(contexts)], indices[len(contexts) :]

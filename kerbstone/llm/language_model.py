"""Score documents with a hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling.

The model uses the Chinese restaurant representation. Each context word has a restaurant whose
customers are the words that follow it. Each of its tables adds a customer to a parent restaurant
shared by all contexts, whose base distribution is uniform over the vocabulary plus one unknown
word. The end token also serves as the context of a document's first word.

Nothing is pruned, broadcast or collected. The sampler state consists of two staged tables:

* ``dishes``: the bigrams that occur more than once, the only ones whose table counts need sampling.
  Each bigram is owned by one of the document blocks that contain it;
* ``vocabulary``: per shard, each word's counts as a context and in the parent restaurant, plus the
  indices of the words each block reports on, so sweep messages only carry values that change.

A sweep has two steps, each of which stages its new state together with its messages to the other.
First, blocks resample their bigrams' table counts in parallel and report them per word. Shards then
resample the parent and respond with new table-opening rates and a new draw of the parent
distribution. The parent's own opening rate is sampled between sweeps from the corpus-wide table
count. Both states are bucketed, so only the messages are shuffled, and each task processes a few
blocks or shards. Random draws are keyed by word or bigram, so they do not depend on the task.

To avoid skew, blocks pre-aggregate word and bigram counts before the shuffle, and bigrams are
sharded by a hash of both words. A frequent word or bigram therefore costs one entry per block, and
no restaurant has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbstone.llm.batches import (
    BatchIterator,
    EncodedWords,
    build_list_array,
    map_batches,
    mix64,
    lengths_to_offsets,
)
from kerbstone.llm.blocks import (
    ROUTING_SCHEMA,
    KEYS_SCHEMA,
    SortedKeys,
    build_responses,
    rebuild_responses,
    flat_map_rows,
    flatten_values,
    flatten_keys,
    gather,
    iter_numbered_blocks,
    pack_arrays,
    scatter,
    scatter_values,
    sums,
    cogroup_apply,
    unpack_array,
    with_columns,
)
from kerbstone.llm.draws import KeyedRandom
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.pitman_yor import PitmanYor
from kerbstone.workspace import StagedTable, stage

_END_TOKEN = np.uint64(1)

# Sentinel block ID for messages that need no response.
_NO_BLOCK = -1

# IDs of the independent random streams, one per sampled quantity.
_KEEPER, _TABLES, _OPENING, _PARENT_TABLES, _PARENT_OPENING, _WEIGHTS = range(6)

_GROUPS_PER_TASK = 3

_BLOCK_SCHEMA = (
    "words binary, tokens binary, lengths binary, trains binary, doc_ids array<long>, "
    "block long, n_words long, n_tokens long"
)
_DISHES_SCHEMA = (
    "words binary, contexts binary, followers binary, customers binary, table_sums binary, "
    "block long"
)
_VOCABULARY_SCHEMA = (
    "words binary, counts binary, least_tables binary, samples binary, reported_places binary, "
    "shard long, n_words long, n_tokens long, parent_customers long, parent_tables long"
)

# Message columns follow the sender's state columns, starting with the recipient column.
_REPORTS_SCHEMA = "shard long, as_context binary, as_dish binary"
_VOCABULARY_AND_RATES_SCHEMA = (
    f"{_VOCABULARY_SCHEMA}, block long, opening binary, weights binary"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters, Gibbs sampler settings, and block and shard sizes."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.7, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    block_bytes: int = 8 << 20
    keys_per_shard: int = 1_500_000

    def __post_init__(self) -> None:
        if self.samples < 1:
            raise ValueError("At least one sample is needed")


def score_documents(
    docs: DataFrame, trains: Column, config: LanguageModelConfig = LanguageModelConfig()
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score all rows.

    To rank a crawl by similarity to a trusted corpus, pass their union and train on the latter.
    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    Output columns after ``doc_id``:

    * ``n_tokens``: the number of tokens in the document;
    * ``n_known``: how many of them occur in the training data;
    * ``train_tokens``: the total number of training tokens;
    * ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing;
    * ``score``: the log10 probability under the model, with predictive probabilities averaged over
      the Gibbs samples;
    * ``perplexity``: the per-token perplexity derived from ``score``.

    Null text is treated as empty and has only the end token. Every input row is counted and scored,
    including duplicates and rows with null IDs. Without training rows, every token is unknown and
    scores are 0. Other columns are ignored, texts are never truncated, and empty input returns no
    rows. Scores are deterministic for a given seed, regardless of input partitioning.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        trains.eqNullSafe(True).alias("trains"),
    )
    encoded = stage(_encode_blocks(texts, config.block_bytes))
    block_stats = encoded.rows.agg(F.count("*"), F.sum("n_words"), F.sum("n_tokens"))
    block_count, *sizes = block_stats.first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shard_counts = [
        max(parallelism, math.ceil((n or 0) / config.keys_per_shard)) for n in sizes
    ]
    sampler = _Sampler(config, block_count, *shard_counts)
    blocks = stage(encoded.rows, "block", _get_num_tasks(block_count)).rows
    encoded.discard()

    bigrams = sampler.count_pairs(blocks)
    dishes, vocabulary = sampler.first_seating(blocks, bigrams.rows)
    totals = [_collect_totals(vocabulary)]
    for sweep_index in range(config.burn_in + config.samples):
        dishes, vocabulary = sampler.sweep(dishes, vocabulary, totals[-1], sweep_index)
        totals.append(_collect_totals(vocabulary))
    return sampler.scores(
        blocks, bigrams, dishes, vocabulary, totals[-config.samples :]
    )


def _get_num_tasks(num_groups: int) -> int:
    return num_groups // _GROUPS_PER_TASK + 1


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents as one row per block, with tokens as indices into its word hashes."""

    def encode(batches: BatchIterator) -> BatchIterator:
        for block_id, batch in iter_numbered_blocks(batches, block_bytes):
            words = EncodedWords.of(batch["text"])
            tokens = np.insert(words.places + 1, np.cumsum(words.per_text), 0)
            row = pack_arrays(
                words=np.insert(words.vocabulary, 0, _END_TOKEN),
                tokens=tokens,
                lengths=words.per_text + 1,
                trains=batch["trains"].to_numpy(zero_copy_only=False),
            )
            yield from with_columns(
                row,
                pa.table(
                    {"doc_ids": build_list_array(batch["doc_id"], [0, len(batch)])}
                ),
                block=block_id,
                n_words=len(words.vocabulary) + 1,
                n_tokens=len(tokens),
            ).to_batches()

    return map_batches(texts, encode, _BLOCK_SCHEMA)


class _TokenBlock:
    """An unpacked block of tokens with their contexts, bigram keys and document boundaries."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.words = unpack_array(row, "words", np.uint64)
        self.tokens = unpack_array(row, "tokens", np.int32)
        self.contexts = np.roll(self.tokens, 1)
        self.lengths = unpack_array(row, "lengths")
        self.trains = np.repeat(unpack_array(row, "trains", bool), self.lengths)

    def pairs(self) -> SortedKeys:
        return SortedKeys(_compute_bigram_keys(self.words, self.contexts, self.tokens))

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _compute_bigram_keys(
    words: np.ndarray, contexts: np.ndarray, next_words: np.ndarray
) -> np.ndarray:
    return mix64(words)[contexts] + words[next_words]


@dataclass(frozen=True)
class _StepResult:
    """Staged output of a sampler step: its new ``state`` and ``messages`` for the next step."""

    state: DataFrame
    messages: DataFrame
    discard: Callable[[], None]

    @classmethod
    def store(
        cls, df: DataFrame, sender_col: str, recipient_col: str, num_senders: int
    ) -> _StepResult:
        """Stage ``df`` bucketed by sender, and split it into state and messages.

        Rows with a non-null ``recipient_col`` are messages. They keep ``sender_col`` and the
        columns from ``recipient_col`` onward.
        """
        staged = stage(df, sender_col, _get_num_tasks(num_senders))
        split_index = df.columns.index(recipient_col)

        def select_where(condition: Column, columns: list[str]) -> DataFrame:
            return staged.rows.where(condition).select(
                *(F.col(name).alias(name) for name in columns)
            )

        state = select_where(F.col(recipient_col).isNull(), df.columns[:split_index])
        messages = select_where(
            F.col(recipient_col).isNotNull(), [sender_col, *df.columns[split_index:]]
        )
        return cls(state, messages, staged.discard)


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _collect_totals(vocabulary: _StepResult) -> Row:
    columns = ("n_words", "n_tokens", "parent_customers", "parent_tables")
    return vocabulary.state.selectExpr(
        *(f"coalesce(sum({n}), 0) AS {n}" for n in columns)
    ).first()


def _lookup_word_indices(shard: pa.Table, requests: pa.Table) -> np.ndarray:
    """Return the index of each requested word in a vocabulary shard, or -1 if it is unknown."""
    words = unpack_array(shard, "words", np.uint64)
    keys = flatten_keys(requests)
    indices = np.searchsorted(words, keys) % len(words)
    return np.where(words[indices] == keys, indices, -1)


def _add_seating_totals(shard: pa.Table, seating: np.ndarray) -> pa.Table:
    """Add the shard's total parent customer and table counts as columns.

    ``seating`` has three rows of per-word counts: context tables, parent customers, parent tables.
    """
    _, customers, tables = seating.sum(axis=1)
    return with_columns(shard, parent_customers=customers, parent_tables=tables)


@dataclass(frozen=True)
class _Sampler:
    """Spark jobs for ``score_documents``. Each job discards the staged tables it supersedes."""

    model: LanguageModelConfig
    block_count: int
    word_shards: int
    pair_shards: int

    def count_pairs(self, blocks: DataFrame) -> StagedTable:
        """Count the training bigrams. This is the only step that shuffles all bigram keys.

        Each bigram is assigned a random owner among the blocks that train on it. The owner receives
        the total count in ``customers``; other blocks receive 0. ``entry`` is a lookup index used
        in scoring: the total count if that is 0 or 1, otherwise a sequence number, starting at 2,
        over the shard's repeated bigrams.
        """

        def count_bigrams(row: pa.Table) -> pa.Table:
            block = _TokenBlock(row)
            bigrams = block.pairs()
            counts = np.add.reduceat(
                block.trains[bigrams.order], bigrams.starts, dtype=np.int32
            )
            return scatter(
                block.number, bigrams.distinct, self.pair_shards, counts=counts
            )

        def assign_owners(partial_counts: pa.Table) -> pa.Table:
            partial_counts = partial_counts.sort_by("block")
            bigrams = SortedKeys(flatten_keys(partial_counts))
            cumulative = lengths_to_offsets(
                flatten_values(partial_counts, "counts", np.int32)[bigrams.order]
            )
            offsets = cumulative[bigrams.starts]
            totals = np.diff(offsets, append=cumulative[-1])
            seen = np.flatnonzero(totals)
            draws = (
                self._draws(bigrams.distinct[seen], _KEEPER, 0).uniform() * totals[seen]
            )
            owners = (
                np.searchsorted(
                    cumulative, offsets[seen] + draws.astype(np.int64), "right"
                )
                - 1
            )
            customers = np.zeros(len(bigrams.order), np.int64)
            customers[bigrams.order[owners]] = totals[seen]
            lookup_indices = np.where(
                totals > 1, 1 + np.cumsum(totals > 1), totals
            ).astype(np.int32)
            return build_responses(
                partial_counts,
                customers=customers,
                entry=lookup_indices[bigrams.places()],
            )

        counts_df = flat_map_rows(
            blocks, count_bigrams, f"{KEYS_SCHEMA}, counts binary"
        )
        num_tasks = _get_num_tasks(self.pair_shards)
        by_shard = counts_df.repartition(num_tasks, "shard").groupBy("shard")
        assignments_df = by_shard.applyInArrow(
            assign_owners, f"{ROUTING_SCHEMA}, customers binary, entry binary"
        )
        return stage(assignments_df, "shard", num_tasks)

    def first_seating(
        self, blocks: DataFrame, bigrams: DataFrame
    ) -> tuple[_StepResult, _StepResult]:
        """Initialize the sampler with one table per dish, and build the training vocabulary."""

        def init_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _TokenBlock(row)
            customers = gather(responses, "customers")
            sorted_bigrams = block.pairs()
            owned = np.flatnonzero(customers)
            token_positions = sorted_bigrams.order[sorted_bigrams.starts[owned]]
            customers = customers[owned]
            bigram_words = np.array(
                [block.contexts[token_positions], block.tokens[token_positions]]
            )

            def count_by_word(indices: np.ndarray) -> np.ndarray:
                return np.bincount(indices, minlength=len(block.words))

            is_repeated = customers > 1
            words = SortedKeys(block.words[bigram_words[:, is_repeated].ravel()])
            contexts, next_words = np.split(words.places(), 2)
            dishes = pack_arrays(
                words=words.distinct,
                contexts=contexts,
                followers=next_words,
                customers=customers[is_repeated],
                table_sums=np.zeros(len(contexts)),
            )
            dishes = with_columns(dishes, block=block.number)
            counts = count_by_word(block.tokens[block.trains])
            seen = np.flatnonzero(counts)
            seen = seen[SortedKeys(block.words[seen]).order]
            word_counts = scatter(
                _NO_BLOCK,
                block.words[seen],
                self.word_shards,
                as_context=count_by_word(bigram_words[0])[seen],
                as_dish=count_by_word(bigram_words[1])[seen],
                counts=counts[seen],
            )
            requests = scatter(block.number, words.distinct, self.word_shards)
            return _concat_tables(dishes, word_counts, requests)

        def init_vocabulary_shard(messages: pa.Table) -> pa.Table:
            is_word_count = pc.equal(messages["block"], _NO_BLOCK)
            word_counts = messages.filter(is_word_count)
            words = SortedKeys(flatten_keys(word_counts))
            context_tables, parent_customers, counts = (
                np.add.reduceat(
                    flatten_values(word_counts, name)[words.order], words.starts
                )
                for name in ("as_context", "as_dish", "counts")
            )
            seating = np.array([context_tables, parent_customers, np.ones_like(counts)])
            shard = pack_arrays(
                words=words.distinct,
                counts=counts,
                least_tables=seating[:2],
                samples=np.empty((0, *seating.shape)),
            )
            shard_id = word_counts["shard"][0].as_py()
            shard = with_columns(
                shard, shard=shard_id, n_words=len(counts), n_tokens=counts.sum()
            )
            requests = messages.filter(pc.invert(is_word_count)).sort_by("block")
            indices = _lookup_word_indices(shard, requests)
            shard = with_columns(shard, pack_arrays(reported_places=indices))
            # With one table per word, each word's base weight is approximately the discount.
            rates = self._rates(shard, seating, indices, self.model.parent.discount, 0)
            return _concat_tables(
                _add_seating_totals(shard, seating), build_responses(requests, **rates)
            )

        schema = f"{_DISHES_SCHEMA}, {_REPORTS_SCHEMA}, keys binary, counts binary"
        assignments_df = bigrams.drop("entry")
        dishes_df = cogroup_apply("block", blocks, assignments_df, init_block, schema)
        dishes = _StepResult.store(dishes_df, "block", "shard", self.block_count)
        by_shard = dishes.messages.repartition(
            _get_num_tasks(self.word_shards), "shard"
        ).groupBy("shard")
        vocabulary_df = by_shard.applyInArrow(
            init_vocabulary_shard, _VOCABULARY_AND_RATES_SCHEMA
        )
        return dishes, _StepResult.store(
            vocabulary_df, "shard", "block", self.word_shards
        )

    def sweep(
        self,
        dishes: _StepResult,
        vocabulary: _StepResult,
        totals: Row,
        sweep_index: int,
    ) -> tuple[_StepResult, _StepResult]:
        """Run one Gibbs sweep over all restaurants, recording the sample if burn-in is over."""
        global_rng = self._draws(np.zeros(1, np.uint64), _PARENT_OPENING, sweep_index)
        (parent_opening_rate,) = self.model.parent.opening_rates(
            totals.parent_tables, global_rng
        )
        base_weight = parent_opening_rate / (totals.n_words + 1)
        is_sample = sweep_index >= self.model.burn_in
        total_weight = self.model.parent.strength + totals.parent_customers

        def resample_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            words = unpack_array(row, "words", np.uint64)
            contexts = unpack_array(row, "contexts")
            next_words = unpack_array(row, "followers")
            opening_rates = gather(responses, "opening", np.float32).astype(float)
            parent_probs = gather(responses, "weights", np.float32) / total_weight
            rates = opening_rates[contexts] * parent_probs[next_words]
            rng = self._draws(
                _compute_bigram_keys(words, contexts, next_words), _TABLES, sweep_index
            )
            tables = self.model.contexts.seat(
                unpack_array(row, "customers"), rates, rng
            )
            if is_sample:
                row = with_columns(
                    row,
                    pack_arrays(table_sums=unpack_array(row, "table_sums") + tables),
                )
            # The vocabulary already counts the first table of every dish.
            extra_tables = {
                "as_context": sums(contexts, tables - 1, len(words)),
                "as_dish": sums(next_words, tables - 1, len(words)),
            }
            block_id = row["block"][0].as_py()
            return _concat_tables(
                row, scatter_values(block_id, words, self.word_shards, **extra_tables)
            )

        def resample_parent(shard: pa.Table, reports: pa.Table) -> pa.Table:
            context_tables, customers = unpack_array(shard, "least_tables")
            reports = reports.sort_by("block")
            indices = unpack_array(shard, "reported_places")
            context_tables = context_tables + sums(
                indices, flatten_values(reports, "as_context"), len(customers)
            )
            customers = customers + sums(
                indices, flatten_values(reports, "as_dish"), len(customers)
            )
            rng = self._draws(
                unpack_array(shard, "words", np.uint64), _PARENT_TABLES, sweep_index
            )
            tables = self.model.parent.seat(
                customers, np.full(len(customers), base_weight), rng
            )
            seating = np.array([context_tables, customers, tables])
            if is_sample:
                samples = np.array([*unpack_array(shard, "samples"), seating])
                shard = with_columns(shard, pack_arrays(samples=samples))
            rates = self._rates(shard, seating, indices, base_weight, sweep_index + 1)
            return _concat_tables(
                _add_seating_totals(shard, seating),
                build_responses(reports, "as_dish", **rates),
            )

        schema = f"{_DISHES_SCHEMA}, {_REPORTS_SCHEMA}"
        resampled_df = cogroup_apply(
            "block", dishes.state, vocabulary.messages, resample_block, schema
        )
        new_dishes = _StepResult.store(resampled_df, "block", "shard", self.block_count)
        dishes.discard()
        resampled_df = cogroup_apply(
            "shard",
            vocabulary.state,
            new_dishes.messages,
            resample_parent,
            _VOCABULARY_AND_RATES_SCHEMA,
        )
        new_vocabulary = _StepResult.store(
            resampled_df, "shard", "block", self.word_shards
        )
        vocabulary.discard()
        return new_dishes, new_vocabulary

    def _rates(
        self,
        shard: pa.Table,
        seating: np.ndarray,
        indices: np.ndarray,
        base_weight: float,
        sweep_index: int,
    ) -> dict[str, np.ndarray]:
        """Sample the table-opening rate and parent weight once per distinct requested word."""
        is_requested = np.zeros(seating.shape[1], bool)
        is_requested[indices] = True
        context_tables, customers, tables = seating[:, is_requested]
        words = unpack_array(shard, "words", np.uint64)[is_requested]
        opening_rng, weights_rng = (
            self._draws(words, stream_id, sweep_index)
            for stream_id in (_OPENING, _WEIGHTS)
        )
        opening_rates = self.model.contexts.opening_rates(
            context_tables, opening_rng
        ).astype(np.float32)
        weights = self.model.parent.dish_weights(
            customers, tables, base_weight, weights_rng
        )
        draw_indices = (np.cumsum(is_requested) - 1)[indices]
        return {
            "opening": opening_rates[draw_indices],
            "weights": weights.astype(np.float32)[draw_indices],
        }

    def scores(
        self,
        blocks: DataFrame,
        bigrams: StagedTable,
        dishes: _StepResult,
        vocabulary: _StepResult,
        sample_totals: list[Row],
    ) -> DataFrame:
        """Look up each block's bigram and word statistics, and sum log probabilities by document."""
        context_prior = self.model.contexts
        totals = sample_totals[-1]

        def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _TokenBlock(row)
            word_stats = gather(responses, "facts", self._fact_type).take(
                SortedKeys(block.words).places()
            )
            counts = np.ascontiguousarray(word_stats["count"])
            mass = gather(responses, "own_mass", np.float32)[
                block.pairs().places()
            ].astype(float)
            for parent_mass, parent_probs in zip(
                word_stats["parent_mass"].T, word_stats["in_parent"].T
            ):
                backoff_weights = parent_mass.astype(float) / len(sample_totals)
                mass += (
                    backoff_weights[block.contexts]
                    * parent_probs.astype(float)[block.tokens]
                )
            # A word's count as a context equals its count as a token.
            log_probs = np.log10(
                mass / (context_prior.strength + counts)[block.contexts]
            )
            unigram_probs = (counts + 0.5) / (
                totals.n_tokens + 0.5 * (totals.n_words + 1)
            )
            return pa.table(
                {
                    "doc_id": row["doc_ids"][0].values,
                    "n_tokens": block.lengths,
                    "n_known": block.by_document(np.minimum(counts, 1)[block.tokens]),
                    "train_tokens": np.full(len(block.lengths), totals.n_tokens),
                    "base_score": block.by_document(
                        np.log10(unigram_probs)[block.tokens]
                    ),
                    "score": block.by_document(log_probs),
                }
            )

        discounted_counts_df = stage(self._own_masses(bigrams.rows, dishes.state)).rows
        bigrams.discard()
        dishes.discard()
        word_stats_df = stage(
            self._word_facts(blocks, vocabulary.state, sample_totals)
        ).rows
        vocabulary.discard()
        scores_df = cogroup_apply(
            "block",
            blocks,
            discounted_counts_df.unionByName(word_stats_df, allowMissingColumns=True),
            score_block,
            "doc_id long, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _own_masses(self, bigrams: DataFrame, dishes: DataFrame) -> DataFrame:
        """Return each block's discounted bigram counts: customers - discount * mean tables."""
        discounted_count = self.model.contexts.own_mass

        def emit_discounted_counts(row: pa.Table) -> pa.Table:
            words = unpack_array(row, "words", np.uint64)
            keys = SortedKeys(
                _compute_bigram_keys(
                    words, unpack_array(row, "contexts"), unpack_array(row, "followers")
                )
            )
            mean_tables = unpack_array(row, "table_sums") / self.model.samples
            mass = discounted_count(unpack_array(row, "customers"), mean_tables).astype(
                np.float32
            )
            return scatter(
                _NO_BLOCK, keys.distinct, self.pair_shards, mass=mass[keys.order]
            )

        def lookup_discounted_counts(
            previous_responses: pa.Table, reports: pa.Table
        ) -> pa.Table:
            repeated_masses = flatten_values(reports, "mass", np.float32)[
                SortedKeys(flatten_keys(reports)).order
            ]
            lookup_table = np.concatenate(
                [np.float32([0, discounted_count(1, 1)]), repeated_masses]
            )
            return rebuild_responses(previous_responses, "entry", own_mass=lookup_table)

        reports_df = flat_map_rows(
            dishes, emit_discounted_counts, f"{KEYS_SCHEMA}, mass binary"
        )
        schema = f"{ROUTING_SCHEMA}, own_mass binary"
        return cogroup_apply(
            "shard",
            bigrams.drop("customers"),
            reports_df,
            lookup_discounted_counts,
            schema,
        )

    def _word_facts(
        self, blocks: DataFrame, vocabulary: DataFrame, sample_totals: list[Row]
    ) -> DataFrame:
        """Look up each block's word counts and per-sample backoff masses and parent probabilities."""
        context_prior = self.model.contexts
        parent_prior = self.model.parent
        base_weights = np.array([self._inherited(totals) for totals in sample_totals])
        total_customers = np.array(
            [totals.parent_customers for totals in sample_totals]
        )

        def lookup_word_stats(shard: pa.Table, requests: pa.Table) -> pa.Table:
            # Unknown words have index -1, which selects a trailing all-zero entry.
            counts = np.zeros(1, np.int64)
            seatings = np.zeros((len(sample_totals), 3, 1), np.int64)
            indices = np.full(len(flatten_keys(requests)), -1)
            if len(shard):
                counts = np.append(unpack_array(shard, "counts"), counts)
                seatings = np.append(unpack_array(shard, "samples"), seatings, axis=2)
                indices = _lookup_word_indices(shard, requests)
            context_tables, customers, tables = seatings.transpose(1, 2, 0)
            parent_weights = parent_prior.own_mass(customers, tables) + base_weights
            word_stats = np.empty(len(counts), self._fact_type)
            word_stats["count"] = counts
            word_stats["parent_mass"] = context_prior.parent_mass(context_tables)
            word_stats["in_parent"] = parent_weights / (
                parent_prior.strength + total_customers
            )
            return build_responses(requests, facts=word_stats.take(indices))

        return cogroup_apply(
            "shard",
            vocabulary.select("shard", "words", "counts", "samples"),
            self._asking_for_words(blocks),
            lookup_word_stats,
            f"{ROUTING_SCHEMA}, facts binary",
        )

    @property
    def _fact_type(self) -> np.dtype:
        per_sample_dtype = np.float32, (self.model.samples,)
        return np.dtype(
            [
                ("count", np.int64),
                ("parent_mass", per_sample_dtype),
                ("in_parent", per_sample_dtype),
            ]
        )

    def _asking_for_words(self, blocks: DataFrame) -> DataFrame:
        def build_requests(row: pa.Table) -> pa.Table:
            words = SortedKeys(unpack_array(row, "words", np.uint64)).distinct
            return scatter(row["block"][0].as_py(), words, self.word_shards)

        return flat_map_rows(
            blocks.select("block", "words"), build_requests, KEYS_SCHEMA
        )

    def _inherited(self, totals: Row) -> float:
        """Return the mean weight each word gets from the parent's uniform base distribution."""
        return self.model.parent.parent_mass(totals.parent_tables) / (
            totals.n_words + 1
        )

    def _draws(self, keys: np.ndarray, stream_id: int, sweep_index: int) -> KeyedRandom:
        return KeyedRandom(keys).stream(self.model.seed, stream_id, sweep_index)

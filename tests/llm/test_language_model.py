"""Test the sampler against enumerated seatings, and scores against exact posteriors and counts."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.llm.draws import KeyedRandom
from kerbstone.llm.language_model import LanguageModelConfig, score_documents
from kerbstone.llm.pitman_yor import PitmanYor, log_stirling
from kerbstone.llm.queries import language_model_scores
from tests.comparing import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, lower_words, generate_prose

END = "<end of text>"


def keyed(num_keys):
    return KeyedRandom(np.arange(num_keys, dtype=np.uint64)).stream(0)


@pytest.mark.parametrize("shape", [0.2, 1.0, 13.5])
def test_gamma_samples_match_numpy_distribution_and_are_deterministic_per_key(shape):
    samples = keyed(50_000).gamma(shape)
    probabilities = np.linspace(0.02, 0.98, 25)
    quantiles = np.quantile(
        np.random.default_rng(0).gamma(shape, size=200_000), probabilities
    )
    assert (samples[:, np.newaxis] < quantiles).mean(axis=0) == pytest.approx(
        probabilities, abs=0.01
    )
    assert np.array_equal(keyed(50_000)[np.array([9, 4])].gamma(shape), samples[[9, 4]])


def exact_table_count_distribution(discount, customers, rate):
    log_weights = log_stirling(discount, max(customers, 2))[customers, : customers + 1]
    log_weights = log_weights + np.arange(customers + 1) * math.log(rate)
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def test_stirling_numbers_match_chinese_restaurant_process_seating_weights():
    process, seatings = PitmanYor(0.6, 2.0), {(): 1.0}
    for _ in range(7):
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[(*tables, 1)] += weight
            for n, size in enumerate(tables):
                next_seatings[
                    (*tables[:n], size + 1, *tables[n + 1 :])
                ] += weight * process.own_mass(size, 1)
        seatings = next_seatings
    weights = [
        sum(w for tables, w in seatings.items() if len(tables) == n) for n in range(8)
    ]
    assert np.exp(log_stirling(0.6)[7, :8]) == pytest.approx(weights)


@pytest.mark.parametrize("customers", [1, 2, 9, 256, 257, 1500])
@pytest.mark.parametrize("rate", [0.01, 2.0, 150.0, 5000.0])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    samples = PitmanYor(0.8, 1.0).seat(
        np.full(8000, customers), np.full(8000, rate), keyed(8000)
    )
    probabilities = exact_table_count_distribution(0.8, customers, rate)
    table_counts = np.arange(customers + 1)
    mean = probabilities @ table_counts
    stddev = math.sqrt(probabilities @ (table_counts - mean) ** 2)
    assert 1 <= samples.min() <= samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.2 * stddev + 1e-9)
    assert samples.std() == pytest.approx(stddev, rel=0.1, abs=0.03)


def exact_predictive_probability(bigram_counts, config, context, word):
    """Return the posterior mean of P(word | context), marginalized over all seatings."""

    def compute_new_table_weight(process, num_tables):
        return math.prod(process.parent_mass(n) for n in range(num_tables))

    def compute_seating_weight(process, customers, tables):
        return math.exp(
            sum(log_stirling(process.discount)[customers[k], tables[k]] for k in tables)
        )

    def enumerate_table_counts(customers):
        assignments = itertools.product(*(range(1, n + 1) for n in customers.values()))
        return (Counter(dict(zip(customers, tables))) for tables in assignments)

    def sum_by_position(position, counts):
        return Counter(bigram[position] for bigram in counts.elements())

    child = config.contexts
    parent = config.parent
    uniform_prob = 1 / (len(sum_by_position(1, bigram_counts)) + 1)
    total_weight = weighted_sum = 0
    for child_tables in enumerate_table_counts(bigram_counts):
        parent_customers = sum_by_position(1, child_tables)
        for parent_tables in enumerate_table_counts(parent_customers):
            weight = compute_seating_weight(
                child, bigram_counts, child_tables
            ) * compute_seating_weight(parent, parent_customers, parent_tables)
            weight *= math.prod(
                compute_new_table_weight(child, n)
                for n in sum_by_position(0, child_tables).values()
            )
            weight *= (
                compute_new_table_weight(parent, parent_tables.total())
                * uniform_prob ** parent_tables.total()
            )
            weight /= math.prod(
                parent.strength + n for n in range(parent_customers.total())
            )
            backoff_mass = (
                parent.own_mass(parent_customers[word], parent_tables[word])
                + parent.parent_mass(parent_tables.total()) * uniform_prob
            )
            backoff_mass *= child.parent_mass(
                sum_by_position(0, child_tables)[context]
            ) / (parent.strength + parent_customers.total())
            discounted_count = child.own_mass(
                bigram_counts[context, word], child_tables[context, word]
            )
            total_weight += weight
            weighted_sum += (
                weight
                * (discounted_count + backoff_mass)
                / (child.strength + sum_by_position(0, bigram_counts)[context])
            )
    return weighted_sum / total_weight


def test_averaged_predictions_approximate_exact_posterior(spark):
    config = LanguageModelConfig(
        PitmanYor(0.5, 2.0), PitmanYor(0.5, 1.0), burn_in=1, samples=12
    )
    bigram_counts = Counter(
        {(END, "a"): 6, ("a", "b"): 5, ("b", END): 5, ("a", END): 1}
    )
    texts = ["a b"] * 5 + ["a", "A B", "b", "c"]
    scores_df = score_documents(
        documents(spark, enumerate(texts)), F.col("doc_id") < 6, config
    )
    for row in scores_df.where("doc_id >= 6").collect():
        bigrams = itertools.pairwise([END, *lower_words(texts[row.doc_id]), END])
        expected = sum(
            math.log10(exact_predictive_probability(bigram_counts, config, *bigram))
            for bigram in bigrams
        )
        assert row.score == pytest.approx(expected, rel=0.08)


def test_counts_and_base_scores_match_brute_force_across_blocks_and_shards(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(n * 7, n % 9) for n in range(30))]
    records = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    config = LanguageModelConfig(
        block_bytes=4000, keys_per_shard=4000, burn_in=1, samples=2
    )
    scores = score_documents(
        documents(spark, records), F.col("doc_id") % 3 > 0, config
    ).collect()

    tokens_by_doc = {doc_id: [*lower_words(text), END] for doc_id, text in records}
    unigram_counts = Counter(
        token
        for doc_id, _ in records
        if (doc_id or 0) % 3
        for token in tokens_by_doc[doc_id]
    )
    denominator = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    assert len(scores) == len(records)
    for row in scores:
        token_counts = [unigram_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / denominator) for n in token_counts)
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(token_counts)))
        assert -math.inf < row.score < 0


def test_scores_do_not_depend_on_partitions_blocks_or_shards(spark):
    docs_df = documents(
        spark,
        enumerate(
            ["so so " * 400, *(generate_prose(40 * n, n % 5) for n in range(20))]
        ),
    )
    unsharded_config = LanguageModelConfig(burn_in=1, samples=1)
    sharded_config = LanguageModelConfig(
        burn_in=1, samples=1, block_bytes=3000, keys_per_shard=300
    )
    assert rows(
        score_documents(docs_df.repartition(1), F.lit(True), unsharded_config)
    ) == rows(score_documents(docs_df.repartition(7), F.lit(True), sharded_config))


def test_held_out_log_likelihood_beats_unigram_baseline(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.99 * base_score


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_handles_empty_training_set(spark, texts):
    config = LanguageModelConfig(burn_in=0, samples=1)
    scores = score_documents(
        documents(spark, enumerate(texts)), F.lit(None), config
    ).collect()
    assert [(row.n_known, row.base_score, row.score) for row in scores] == [
        (0, 0, 0)
    ] * len(texts)


def test_bigram_counts_propagate_to_every_block_containing_the_bigram(spark):
    """With near-zero discount and strength, probabilities reduce to bigram count / context count."""
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abcdefghijkl"), n % 11)) for n in range(40)]
    bigrams_by_doc = [
        list(itertools.pairwise([END, *text.split(), END])) for text in texts
    ]
    bigram_counts = Counter(bigram for bigrams in bigrams_by_doc for bigram in bigrams)
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    config = LanguageModelConfig(
        PitmanYor(1e-7, 1e-7), block_bytes=100, keys_per_shard=20, burn_in=0, samples=1
    )
    # The second copy of each text is held out.
    docs_df = documents(spark, enumerate(texts * 2))
    scores = score_documents(docs_df, F.col("doc_id") < len(texts), config).collect()
    assert len(scores) == 2 * len(texts) and {1, 2, 3} <= set(bigram_counts.values())
    for row in scores:
        bigrams = bigrams_by_doc[row.doc_id % len(texts)]
        expected = sum(
            math.log10(bigram_counts[bigram] / context_counts[bigram[0]])
            for bigram in bigrams
        )
        assert row.score == pytest.approx(expected, abs=1e-4)

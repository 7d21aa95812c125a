"""Test sketch guarantees, and check near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kerbstone.llm.near_duplicates import (
    NearDuplicateConfig,
    group_near_duplicates,
    remove_near_duplicates,
)
from kerbstone.llm.sketches import (
    compute_intersection_sizes,
    compute_similarity_sketches,
)
from tests.comparing import event_log, rows, sum_task_metric
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    generate_prose,
    words,
)


def brute_force_duplicate_groups(texts, threshold_percent):
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in map(lower_words, texts)
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


def make_edge_case_texts():
    """Return near-threshold variants, a transitive chain, a shared passage and boundary pairs."""
    rng = random.Random(6)
    base = words(120, 1)
    chain = words(400, 2)
    passage = words(80, 3)

    def make_variant(variant_id):
        edit_positions = set(rng.sample(range(120), rng.randint(1, 3)))
        return [
            f"edit{variant_id % 7}" if n in edit_positions else word
            for n, word in enumerate(base)
        ]

    word_lists = [
        *map(make_variant, range(120)),
        *(chain[n : n + 100] for n in range(0, 300, 6)),
        *(passage + words(1 + n % 40, f"tail{n}") for n in range(120)),
        *(words(104, 4)[:n] for n in (104, 89)),
        *(words(104, 5)[:n] for n in (104, 88)),
        *[words(30, 6)] * 40,
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        "ONE",
        "one two three four",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 6, 60, 3000])
def test_sketches_fill_all_bins_and_give_unbiased_low_variance_estimates(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(200, 2 * size), dtype=np.uint64
    )
    subset_sketches, superset_sketches = (
        compute_similarity_sketches(list(elements[:, :n]), 128)
        for n in (size, 2 * size)
    )
    assert (subset_sketches >> 32).max() < 2 * 128
    jaccard_estimates = (subset_sketches == superset_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert jaccard_estimates.std() <= 1.15 * (0.5 * 0.5 / 128) ** 0.5


@pytest.mark.parametrize("probes", [1, 4])
def test_intersection_sizes_are_exact(probes):
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(9000, size=n, dtype=np.uint64))
        for n in (5000, 1, 70, 6000, 9)
    ]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:probes]]
    assert compute_intersection_sizes(sets[:probes], sets).tolist() == expected


def test_groups_match_brute_force(spark):
    texts = make_edge_case_texts()
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), NearDuplicateConfig(0.85)
    )
    assert rows(groups_df) == brute_force_duplicate_groups(texts, 85)


def test_groups_match_brute_force_with_small_tiles_and_shuffle_joins(
    spark, as_if_large
):
    texts = make_edge_case_texts()
    config = NearDuplicateConfig(tile_shingles=1500, crowded_members=8)
    groups_df = group_near_duplicates(documents(spark, enumerate(texts)), config)
    assert rows(groups_df) == brute_force_duplicate_groups(texts, 80)


def test_large_cluster_of_template_pages_is_not_reshuffled_per_band(spark, tmp_path):
    rng = random.Random(3)
    template = words(300, "template")

    def make_page(page_id):
        edit_positions = set(rng.sample(range(300 if page_id % 10 else 30), 5))
        return " ".join(
            f"p{page_id}w{n}" if n in edit_positions else w
            for n, w in enumerate(template)
        )

    texts = list(map(make_page, range(700)))
    docs_df = documents(spark, enumerate(texts))
    expected = brute_force_duplicate_groups(texts, 85)
    with event_log(spark, tmp_path) as events:
        assert (
            rows(group_near_duplicates(docs_df, NearDuplicateConfig(0.85))) == expected
        )
    assert not all(is_kept for *_, is_kept in expected)
    shuffle_bytes = sum_task_metric(
        events, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )
    assert shuffle_bytes < 4 * sum(map(len, texts))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(200, 1)
    other_text = generate_prose(200, 2)
    records = [
        (5, text),
        (3, f"{text} More."),
        (3, f"{text} More."),
        (None, text),
        (None, text),
    ]
    docs_df = documents(spark, [*records, (7, other_text), (8, None), (9, None)])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id", "kept")) == [
        (n, "clash") for n in (None, None, 3, 7, 8, 9)
    ]


def test_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0

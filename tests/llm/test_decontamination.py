"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import pytest
import regex

from kerbstone.llm.decontamination import (
    ContainmentConfig,
    find_leaks,
    remove_contaminated,
)
from tests.comparing import event_log, get_physical_plan, rows, count_shuffled_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [
    " ".join(words(n, f"item{n}")) for n in (2, 5, 6, 9, 14, 35, 36, 130, 1500)
]


def items(spark, records):
    return with_conflicting_columns(
        table(spark, list(records), "item_id long, text string")
    )


def tokenize_words(text):
    return regex.findall(
        r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", (text or "").lower()
    )


def shingles(tokens, width):
    return {
        tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1) if width
    }


def of_item(text):
    return shingles(tokenize_words(text), min(5, len(tokenize_words(text))))


def of_document(text):
    return set().union(*(shingles(tokenize_words(text), width) for width in range(6)))


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_leaks_match_brute_force(spark, threshold, request):
    if threshold < 0.8:
        request.getfixturevalue("as_if_large")
    texts = [*EDGE_CASE_TEXTS, *BENCHMARK_ITEMS]
    for item_id, item_words in enumerate(map(str.split, BENCHMARK_ITEMS)):
        for fraction in (0.3, 0.5, 0.8, 0.86, 0.9, 1):
            leak = ",\n".join(item_words[: round(fraction * len(item_words))]).title()
            texts.append(
                f"{generate_prose(10 * 3 ** (item_id % 7), fraction)} {leak}! {generate_prose(20, item_id)}"
            )
    texts += [
        f"{generate_prose(3000, 1)} Who wrote this play? {generate_prose(9, 2)}",
        "他问世界上最高的山是哪一座然后走了",
    ]
    short_items = [
        "who wrote this play",
        "wrote this who",
        "世界上最高的山，是哪一座？",
        "東京",
        "again",
    ]
    item_texts = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[4], *short_items, None, "", "?!"]
    item_shingle_sets = list(map(of_item, item_texts))
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(map(of_document, texts))
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = items(spark, enumerate(item_texts))
    leaks_df = find_leaks(
        docs_df, benchmark_df.union(benchmark_df), ContainmentConfig(threshold)
    )
    assert any(row[-1] == 0.8 for row in expected)
    assert {(len(texts) - 2, 10), (len(texts) - 1, 12)} <= {row[:2] for row in expected}
    assert rows(leaks_df) == expected
    assert "Python" not in get_physical_plan(leaks_df)


def test_large_benchmark_shuffles_only_candidate_matches(spark, as_if_large, tmp_path):
    docs_df = documents(
        spark,
        enumerate([BENCHMARK_ITEMS[5], *(generate_prose(5000, n) for n in range(20))]),
    )
    with event_log(spark, tmp_path) as events:
        assert (
            len(rows(find_leaks(docs_df, items(spark, enumerate(BENCHMARK_ITEMS[1:])))))
            == 1
        )
    assert count_shuffled_rows(events) < 20 * 5000 / 50


def test_signature_length_shrinks_for_long_items_and_is_zero_for_small_documents():
    config = ContainmentConfig()
    lengths = [
        config.document_signature_length(12, item_size_class)
        for item_size_class in (0, 5, 9, 14)
    ]
    assert lengths[0] == 8191 > lengths[1] > 10 * lengths[2] > lengths[3] == 0


def test_removes_contaminated_rows_and_preserves_columns(spark):
    records = [
        (1, BENCHMARK_ITEMS[5]),
        (1, BENCHMARK_ITEMS[5]),
        (None, BENCHMARK_ITEMS[5]),
        (2, None),
        (3, "fine"),
        (3, "fine"),
    ]
    docs_df = documents(spark, records)
    clean_df = remove_contaminated(docs_df, items(spark, [(None, BENCHMARK_ITEMS[5])]))
    assert clean_df.dtypes == docs_df.dtypes
    assert rows(clean_df.select("doc_id", "doc")) == [
        (2, "clash"),
        (3, "clash"),
        (3, "clash"),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), items(spark, enumerate(BENCHMARK_ITEMS))
        ).count()
        == 0
    )
    assert (
        remove_contaminated(
            documents(spark, enumerate(BENCHMARK_ITEMS)), items(spark, [])
        ).count()
        == 9
    )

"""Tests for token counting and cached tokenization against full-text tokenizer output."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstone.llm.batches import hash_texts, segment_sums
from kerbstone.llm.pretokens import CachingEncoder, HashTable, PreTokens, read_tokenizer
from kerbstone.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from kerbstone.llm.token_counts import count_tokens, build_token_count_cache
from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000.,'«aZs1éΣ\u0301東🙂",
    "<|endoftext|>",
    "'ll",
]


@functools.cache
def forgetful_encoder(name):
    return CachingEncoder(read_tokenizer(name), cache_size=200)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_pre_token_ids_match_full_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    pre_tokens = PreTokens.of(pa.array(["skipped", *texts])[1:])
    ids, lengths = encoder.encode(pre_tokens)
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ids.tolist() == sum(expected, [])
    assert segment_sums(lengths, pre_tokens.per_text).tolist() == list(
        map(len, expected)
    )


def test_hash_table_resolves_collisions():
    keys = np.arange(300, dtype=np.uint64) << 40
    table = HashTable()
    for batch in np.split(np.arange(200), [3, 50]):
        table.add(keys[batch], batch)
    assert table.get(keys).tolist() == [*range(200), *[-1] * 100]


def test_token_counts_match_tokenizer_library(spark):
    input_rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer(COUNTING_TOKENIZER))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in input_rows)
    ]
    docs = documents(spark, input_rows)
    assert rows(count_tokens(docs, COUNTING_TOKENIZER)) == expected
    assert (
        rows(count_tokens(docs, COUNTING_TOKENIZER, frequent=HashTable())) == expected
    )


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).count() == 0


def test_small_cache_retains_frequent_pre_tokens_after_tree_aggregation(spark):
    docs = spark.range(2000, numPartitions=40).selectExpr(
        "id AS doc_id", "concat('rare', id, ' zzyzx other', id) AS text"
    )
    cache = build_token_count_cache(docs, COUNTING_TOKENIZER, entries=8)
    assert cache.size <= 8
    assert cache.get(hash_texts(pa.array([" zzyzx"])))[0] > 1
    assert "Exchange" not in get_physical_plan(
        count_tokens(docs, COUNTING_TOKENIZER, cache)
    )


def test_rejects_tokenizer_incompatible_with_pre_token_splitting(tmp_path):
    definition = json.loads(read_tokenizer(PACKING_TOKENIZER))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="span"):
        read_tokenizer(str(tmp_path / "other.json"))

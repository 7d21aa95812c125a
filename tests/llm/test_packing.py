"""Test best-fit packing against a linear search, and packed sequences against tokenizer output."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbstone.llm.packing import (
    TOKEN_ID_DTYPE,
    OpenWindows,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from kerbstone.llm.pretokens import read_tokenizer
from kerbstone.llm.queries import PACKING_TOKENIZER
from kerbstone.workspace import checkpoint
from tests.comparing import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

WINDOW, END, PAD = 100, 0, 7


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_place_selects_best_fit_window(case):
    window_size, lengths = case
    windows = OpenWindows(window_size)
    remaining_capacity = {}
    for length in lengths:
        best_fit_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window_size,
        )
        window_id, offset = windows.place(length)
        assert (
            remaining_capacity.get(window_id, window_size)
            == best_fit_capacity
            == window_size - offset
        )
        remaining_capacity[window_id] = best_fit_capacity - length


def test_sequences_contain_every_token_exactly_once(spark):
    boundary_texts = ["a" + " a" * (n - 2) for n in (WINDOW, WINDOW + 1, 2 * WINDOW)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_prose(n, n) for n in range(1, 60)),
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    packed_df = checkpoint(
        pack_documents(documents(spark, records), PACKING_TOKENIZER, WINDOW, END)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, WINDOW, PAD).collect()
    }

    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in records:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected.update(
            (doc_id, n, len(token_ids), *token_ids[n : n + WINDOW])
            for n in range(0, len(token_ids), WINDOW)
        )
    actual, sequence_lengths = Counter(), Counter()
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *token_ids.tolist()] += 1
    assert actual == expected
    for sequence_id, num_tokens in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, TOKEN_ID_DTYPE)[
            num_tokens:
        ].tolist()
        assert num_tokens == sequences[sequence_id].n_tokens <= WINDOW
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [PAD] * (WINDOW - num_tokens)
        )


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "0L AS start",
        "1 + pmod(xxhash64(id), 600) AS length",
        "'clash' AS offset",
    )
    actual, actual_repartitioned = (
        rows(pack_pieces(pieces_df.repartition(n), 1024, 6000, 1500)) for n in (2, 5)
    )
    assert actual == actual_repartitioned
    assert len({row[3] >> 32 for row in actual}) == 4
    assert sum(row[2] for row in actual) > 0.995 * 1024 * len(
        {row[3] for row in actual}
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), PACKING_TOKENIZER, WINDOW, END).count()
        == 0
    )

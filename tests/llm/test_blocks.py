"""Tests for the scatter/gather array exchange between blocks and shards."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm.blocks import (
    SortedKeys,
    build_responses,
    rebuild_responses,
    flatten_values,
    flatten_keys,
    gather,
    scatter,
    scatter_values,
)

# Include small keys, which differ only in the low bits that hold the index during sorting.
KEY_ARRAYS = st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)).map(
    lambda n: np.array(n, np.uint64)
)


@given(KEY_ARRAYS)
@settings(deadline=None)
def test_sorted_keys_matches_numpy_unique(keys):
    unique_keys, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    sorted_keys = SortedKeys(keys)
    assert np.array_equal(sorted_keys.distinct, unique_keys)
    assert np.array_equal(sorted_keys.order[sorted_keys.starts], first_indices)
    assert np.array_equal(sorted_keys.places(), inverse_indices)


@given(KEY_ARRAYS.filter(len), st.integers(1, 9))
@settings(deadline=None)
def test_gather_returns_responses_in_key_order(keys, num_shards):
    keys = np.unique(keys)
    requests = scatter(7, keys, num_shards)
    shard_requests = [requests.slice(n, 1) for n in reversed(range(len(requests)))]
    responses = pa.concat_tables(
        build_responses(request, digit=(flatten_keys(request) % 10).astype(np.int32))
        for request in shard_requests
    )
    assert np.array_equal(gather(responses, "digit", np.int32), keys % 10)
    squares = rebuild_responses(responses, "digit", square=np.arange(10) ** 2)
    assert np.array_equal(gather(squares, "square"), (keys % 10) ** 2)


@given(KEY_ARRAYS.filter(len), st.integers(1, 9))
@settings(deadline=None)
def test_scatter_values_matches_scatter_without_keys_and_supports_gather(
    keys, num_shards
):
    keys = np.unique(keys)
    digits = (keys % 10).astype(np.int64)
    requests = scatter_values(7, keys, num_shards, digit=digits)
    assert requests == scatter(7, keys, num_shards, digit=digits).drop_columns("keys")
    responses = build_responses(
        requests, "digit", square=flatten_values(requests, "digit") ** 2
    )
    assert np.array_equal(gather(responses, "square"), digits**2)

"""Count document tokens map-side, using a two-tier cache of token counts per pre-token.

The first tier is a small broadcast table of the corpus's frequent pre-tokens. Misses are tokenized
once per worker and stored in that worker's local cache. No rows are shuffled by pre-token.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import (
    BatchIterator,
    hash_texts,
    map_batches,
    segment_sums,
    slice_text_batches,
)
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.pretokens import (
    CachingEncoder,
    HashTable,
    PreTokens,
    read_tokenizer,
    worker_encoder,
)
from kerbstone.workspace import stage

# At this size the broadcast table takes 1.3 MB, and each task's summary at most 3 MB.
FREQUENT_PRETOKENS = 65_536

# Longer pre-tokens are only cached on the workers.
_MAX_FREQUENT_BYTES = 32

_SUMMARY_MERGE_FAN_IN = 8
_SUMMARY_SCHEMA = "part long, pretokens array<binary>, counts array<long>"
_EMPTY_COUNTS = pa.schema({"pretoken": pa.binary(), "count": pa.int64()}).empty_table()


def count_tokens(
    docs: DataFrame, tokenizer_path: str, frequent: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each document.

    Counts match the tokenizer's output without added special tokens, truncation or padding. A
    special token appearing in the text counts as one token. ``frequent`` must come from
    ``build_token_count_cache`` with the same tokenizer; by default it is built from ``docs``, which
    costs a second scan. It only affects performance, so a cache from a similar corpus can be reused.

    Null text is treated as empty and has no tokens. Each input row yields one output row, including
    duplicates and null ids. Other columns are ignored, and empty input yields no rows.
    """
    if frequent is None:
        frequent = build_token_count_cache(docs, tokenizer_path)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (read_tokenizer(tokenizer_path), frequent)
    )

    def count_partition(batches: BatchIterator) -> BatchIterator:
        tokenizer_definition, cache = broadcast_state.value
        for batch in slice_text_batches(batches):
            pretokens = PreTokens.of(batch["text"])
            token_counts = cache.get(pretokens.hashes)
            cache_misses = np.flatnonzero(token_counts < 0)
            token_counts[cache_misses] = worker_encoder(tokenizer_definition).lengths(
                pretokens.distinct.take(cache_misses), pretokens.hashes[cache_misses]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": segment_sums(
                        token_counts[pretokens.places], pretokens.per_text
                    ),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(
        texts_df, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


def build_token_count_cache(
    docs: DataFrame, tokenizer_path: str, entries: int = FREQUENT_PRETOKENS
) -> HashTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens in ``docs``.

    Each task builds one bounded Misra-Gries summary, and the summaries are combined by tree
    aggregation (Agarwal et al., "Mergeable summaries", 2012). Any short pre-token with a relative
    frequency above 1 / ``entries`` is guaranteed to be included.
    """

    def summarize_partition(batches: BatchIterator) -> BatchIterator:
        counts = (
            _count_pretokens(batch["text"]) for batch in slice_text_batches(batches)
        )
        yield from _build_summary_row(
            TaskContext.get().partitionId(), counts, entries
        ).to_batches()

    def merge_group(group: pa.Table) -> pa.Table:
        return _build_summary_row(
            group["part"][0].as_py(), _iter_summary_counts(group), entries
        )

    level = stage(
        map_batches(
            docs.select(text_or_empty().alias("text")),
            summarize_partition,
            _SUMMARY_SCHEMA,
        )
    )
    while level.rows.count() > _SUMMARY_MERGE_FAN_IN:
        parents_df = level.rows.withColumn(
            "part", F.expr(f"part div {_SUMMARY_MERGE_FAN_IN}")
        )
        level, previous_level = (
            stage(
                parents_df.groupBy("part").applyInArrow(merge_group, _SUMMARY_SCHEMA)
            ),
            level,
        )
        previous_level.discard()
    pretokens = _merge_summaries(_iter_summary_counts(level.rows.toArrow()), entries)[
        "pretoken"
    ].combine_chunks()
    level.discard()

    hashes = hash_texts(pretokens)
    cache = HashTable(np.int16)
    cache.add(
        hashes,
        CachingEncoder(read_tokenizer(tokenizer_path)).lengths(pretokens, hashes),
    )
    return cache


def _count_pretokens(texts: pa.Array) -> pa.Table:
    pretokens = PreTokens.of(texts)
    counts = pa.table(
        [pretokens.distinct, np.bincount(pretokens.places)], schema=_EMPTY_COUNTS.schema
    )
    return counts.filter(
        pc.less_equal(pc.binary_length(pretokens.distinct), _MAX_FREQUENT_BYTES)
    )


def _merge_summaries(summaries: Iterable[pa.Table], entries: int) -> pa.Table:
    def merge_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        grouped = pa.concat_tables([left, right]).group_by(
            "pretoken", use_threads=False
        )
        summed = grouped.aggregate([("count", "sum")])
        counts = summed["count_sum"].to_numpy()
        if len(counts) > entries:
            counts = counts - np.partition(counts, -entries - 1)[-entries - 1]
        return pa.table(
            [summed["pretoken"], counts], schema=_EMPTY_COUNTS.schema
        ).filter(counts > 0)

    return functools.reduce(merge_pair, summaries, _EMPTY_COUNTS)


def _build_summary_row(
    partition_id: int, summaries: Iterable[pa.Table], entries: int
) -> pa.Table:
    merged = _merge_summaries(summaries, entries)
    list_arrays = [
        pa.ListArray.from_arrays([0, len(merged)], c.combine_chunks())
        for c in merged.columns
    ]
    return pa.table(
        [pa.array([partition_id], pa.int64()), *list_arrays],
        ["part", "pretokens", "counts"],
    )


def _iter_summary_counts(summary_rows: pa.Table) -> Iterable[pa.Table]:
    for pretokens, counts in zip(summary_rows["pretokens"], summary_rows["counts"]):
        yield pa.table([pretokens.values, counts.values], schema=_EMPTY_COUNTS.schema)

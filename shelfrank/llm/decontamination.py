"""Detect and remove documents that contain passages from an evaluation benchmark.

The benchmark's q-gram index is broadcast to avoid shuffling the documents. A benchmark too large
to broadcast at once is searched block by block; only each block's matched spans are persisted,
then joined back to the documents on a digest of the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    sha2,
    struct,
)

from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.batches import (
    CachedBroadcast,
    iter_text_slices,
    limit_arrow_batch_size,
)
from shelfrank.llm.columns import valid_utf8_text
from shelfrank.llm.qgram_index import MatchRule, QGramIndex
from shelfrank.operators.rows import union_all
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import store

_SEARCH_BATCH_BYTES = 2**20
_SPANS_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Searches full documents for a benchmark's (item_id, text) rows, matching by ``rule``.

    About ``block_chars`` benchmark characters are indexed at a time, at roughly 25 bytes each.
    Null or empty text in either table never matches. Ids are only passed through, so they may be
    null or duplicated. Duplicate documents are each checked; duplicate benchmark items count once.
    An empty benchmark leaves every document clean, and an empty corpus returns no rows.
    """

    rule: MatchRule = MatchRule()
    block_chars: int = 4_000_000

    def with_spans(self, docs_df: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add or replace ``spans``, a sorted array of (item_id, start, end, edits).

        ``text[start:end]``, indexed by code point, covers a run of overlapping windows that match
        the item, and ``edits`` is the minimum edit distance among those windows.
        """
        results_df = self._search(docs_df.drop("spans"), benchmark)
        return results_df.select("doc.*", array_sort("spans").alias("spans"))

    def keep_clean(self, docs_df: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents with no benchmark match, with all columns unchanged."""
        return (
            self._search(docs_df, benchmark).filter("size(spans) = 0").select("doc.*")
        )

    def _search(self, docs_df: DataFrame, benchmark: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs_df.sparkSession)
        nested_df = docs_df.select(struct("*").alias("doc"))
        empty_spans = array().cast(_SPANS_SCHEMA)
        blocks = self._blocks(benchmark)
        if len(blocks) <= 1:
            return nested_df.withColumn(
                "spans", self._spans_of(blocks[0]) if blocks else empty_spans
            )

        keyed_df = nested_df.withColumn(
            "digest", sha2(valid_utf8_text("doc.text"), 256)
        )
        span_cols = (explode(self._spans_of(block)).alias("span") for block in blocks)
        match_dfs = (
            store(keyed_df.select("digest", span).distinct(), "spans")
            for span in span_cols
        )
        spans_df = (
            union_all(match_dfs)
            .groupBy("digest")
            .agg(collect_list("span").alias("spans"))
        )
        joined_df = skew_aware_join(keyed_df, spans_df, ["digest"])
        return joined_df.select("doc", coalesce("spans", empty_spans).alias("spans"))

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        items_df = benchmark.select(
            col("item_id").cast("bigint"), valid_utf8_text().alias("text")
        )
        [(n_chars,)] = items_df.selectExpr("nvl(sum(length(text) + 1), 0)").collect()
        n_blocks = math.ceil(n_chars / self.block_chars)
        block_id = hash_bucket(n_blocks, "item_id", "text")
        return [items_df.filter(block_id == i).distinct() for i in range(n_blocks)]

    def _spans_of(self, block_df: DataFrame) -> Column:
        items = block_df.toArrow()
        index = QGramIndex(items["text"].to_pylist(), self.rule)
        broadcast = CachedBroadcast(
            block_df.sparkSession, (index, items["item_id"].combine_chunks())
        )

        @arrow_udf(_SPANS_SCHEMA)
        def benchmark_spans(texts: pa.Array) -> pa.Array:
            local_index, item_ids = broadcast.value
            return pa.concat_arrays(
                [
                    _merge_windows_to_spans(
                        local_index.search(batch.to_pylist()), len(batch), item_ids
                    )
                    for batch in iter_text_slices(texts, _SEARCH_BATCH_BYTES)
                ]
            )

        return benchmark_spans(valid_utf8_text("doc.text"))


def _merge_windows_to_spans(
    windows: np.ndarray, n_texts: int, item_ids: pa.Array
) -> pa.ListArray:
    """Merge overlapping windows into spans for each (text, item) pair."""
    merged: list[list[int]] = []
    for text_idx, item_idx, start, end, edits in sorted(windows.tolist()):
        if merged and merged[-1][:2] == [text_idx, item_idx] and start <= merged[-1][3]:
            merged[-1][3:] = max(merged[-1][3], end), min(merged[-1][4], edits)
        else:
            merged.append([text_idx, item_idx, start, end, edits])
    text_indices, item_indices, *span_fields = (
        np.array(merged, np.int64).reshape(-1, 5).T
    )
    spans = pa.StructArray.from_arrays(
        [item_ids.take(item_indices), *span_fields],
        ["item_id", "start", "end", "edits"],
    )
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)

"""Training sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., 2006).

A document is split into chunks only if it exceeds the context window. Chunks are hashed into
buckets (the ``lane`` column), and each bucket is packed online in ``doc_id`` order: a chunk goes
to the window that minimises the sum of squared open-window counts per fill level. A bucket streams
its rows and keeps only its open windows in memory. The result does not depend on partitioning, so
failed tasks are safe to retry. Only the rows of a hot ``doc_id`` are salted by their position in
the input, and they are materialized first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfrank.functions import sql
from shelfrank.functions.arrow import flatten_values, list_offsets
from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.batches import (
    CachedBroadcast,
    expand_ranges,
    iter_text_slices,
    limit_arrow_batch_size,
)
from shelfrank.llm.columns import valid_utf8_text
from shelfrank.llm.tokenizing import ENCODE_BATCH_BYTES, TokenEncoder
from shelfrank.operators.skew import build_hot_key_filter
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage import store

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id bigint, salt bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class OpenWindows:
    """One bucket's partially filled windows, indexed by free capacity in steps of ``level_tokens``."""

    def __init__(self, window: int, level_tokens: int) -> None:
        self._window, self._step = window, level_tokens
        n_levels = window // level_tokens + 1
        self._counts = np.zeros(n_levels, np.int64)
        self._waiting: list[list[tuple[int, int]]] = [[] for _ in range(n_levels)]
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a window, and return the window id and the chunk's offset in it."""
        level = self._best_level(length)
        if level is None:
            window_id, offset = self._n_opened, 0
            self._n_opened += 1
        else:
            window_id, offset = self._waiting[level].pop()
            self._counts[level] -= 1
        # A window with less than one step of free capacity is treated as full.
        if new_level := (self._window - offset - length) // self._step:
            self._waiting[new_level].append((window_id, offset + length))
            self._counts[new_level] += 1
        return window_id, offset

    def _best_level(self, length: int) -> int | None:
        """Return the level that minimises the sum of squares, or None to open a new window."""
        counts = self._counts
        steps = math.ceil(length / self._step)
        target_levels = np.flatnonzero(counts[steps:])
        if not len(target_levels):
            return None
        insert_costs = 2 * counts + 1
        insert_costs[0] = 0
        deltas = insert_costs[target_levels] - (2 * counts[target_levels + steps] - 1)
        best = deltas.argmin()
        if deltas[best] > insert_costs[(self._window - length) // self._step]:
            return None
        return int(target_levels[best]) + steps


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Fill levels a few tokens wide need far fewer open windows than single-token levels, at the cost
    of up to ``level_tokens - 1`` padding tokens in a window that is treated as full.
    """

    tokenizer_path: str
    end_id: int
    window: int = 2048
    level_tokens: int = 16
    docs_per_lane: int = 8192

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return packed chunks as (doc_id, start, length, doc_tokens, ids, sequence_id, offset).

        Every token belongs to exactly one chunk. A null or empty text yields only ``end_id``, a
        null ``doc_id`` stays null, duplicate rows are packed separately, and ties go to the fullest
        window. Other columns are ignored, and an empty input produces no chunks. This triggers a
        count of ``docs``, so materialize them first if they are expensive to compute.
        """
        return self.place(self.cut(docs), docs.count())

    def cut(self, docs: DataFrame) -> DataFrame:
        """Tokenize and split documents into (doc_id, salt, start, length, doc_tokens, ids) chunks.

        ``ids`` holds little-endian uint32 token ids. ``salt`` distinguishes the rows of a
        ``doc_id`` that is too frequent for one bucket.
        """
        limit_arrow_batch_size(docs.sparkSession)
        encoder = CachedBroadcast(docs.sparkSession, TokenEncoder(self.tokenizer_path))

        def encode_and_chunk(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.drop_columns("text")
                for texts in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
                    yield self._pieces(keys[: len(texts)], encoder.value.encode(texts))
                    keys = keys[len(texts) :]

        texts = docs.select(
            col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
        )
        return _salt_hot_doc_ids(texts).mapInArrow(encode_and_chunk, _PIECE_SCHEMA)

    def place(self, chunks: DataFrame, n_docs: int) -> DataFrame:
        """Assign ``sequence_id`` and ``offset`` to the chunks of ``n_docs`` documents; drop ``salt``.

        The assignment does not depend on ``ids``, which may be omitted to reduce shuffle size.
        """
        n_buckets = max(1, math.ceil(n_docs / self.docs_per_lane))

        def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current_bucket, windows = None, None
            for batch in batches:
                buckets = batch["lane"].to_numpy()
                assignments = []
                for bucket, length in zip(
                    buckets.tolist(), batch["length"].to_pylist(), strict=True
                ):
                    if bucket != current_bucket:
                        current_bucket = bucket
                        windows = OpenWindows(self.window, self.level_tokens)
                    assignments.append(windows.place(length))
                window_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
                packed = batch.append_column(
                    "sequence_id", pa.array(window_ids * n_buckets + buckets)
                )
                yield packed.append_column("offset", pa.array(offsets)).drop_columns(
                    "lane"
                )

        bucket = hash_bucket(n_buckets, "doc_id", "start", "doc_tokens", "salt")
        bucketed = chunks.withColumn("lane", bucket).drop("salt")
        chunk_schema = chunks.drop("salt").schema
        sort_keys = [
            "lane",
            "doc_id",
            "doc_tokens",
            "start",
            *map(sql.name, chunk_schema.names),
        ]
        schema = (
            StructType(list(chunk_schema))
            .add("sequence_id", "long")
            .add("offset", "long")
        )
        n_partitions = get_shuffle_partitions(chunks.sparkSession, n_buckets)
        ordered = bucketed.repartitionById(
            n_partitions, col("lane")
        ).sortWithinPartitions(*sort_keys)
        return ordered.mapInArrow(pack_buckets, schema)

    def sequences(self, packed: DataFrame, pad_id: int = 0) -> DataFrame:
        """Group :meth:`pack` output into (sequence_id, n_tokens, offsets, ids), padded to ``window``."""
        chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
        grouped = packed.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), chunks
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
        padded = rpad(
            ids, self.window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
        )
        return grouped.select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            padded.alias("ids"),
        )

    def _pieces(self, keys: pa.RecordBatch, encoded: pa.ListArray) -> pa.RecordBatch:
        offsets = list_offsets(encoded)
        ids = np.insert(flatten_values(encoded), offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // self.window)
        doc_indices = np.repeat(np.arange(len(encoded)), n_chunks)
        starts = expand_ranges(np.zeros_like(n_chunks), n_chunks) * self.window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, self.window)
        byte_offsets = np.r_[0, np.cumsum(lengths * _ID_BYTES)].astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": keys["doc_id"].take(doc_indices),
                "salt": keys["salt"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


def _salt_hot_doc_ids(texts: DataFrame) -> DataFrame:
    """Add a ``salt`` column that is unique for each row of a hot ``doc_id`` and null otherwise."""
    unsalted = texts.withColumn("salt", lit(None).cast("bigint"))
    is_hot = build_hot_key_filter(texts, ["doc_id"])
    if is_hot is None:
        return unsalted
    salted = texts.filter(is_hot).withColumn("salt", monotonically_increasing_id())
    return unsalted.filter(~is_hot).union(store(salted, "hot-documents"))

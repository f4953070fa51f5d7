"""Sharding with vector bin packing (the dot-product heuristic of Panigrahy et al., 2011).

Identical texts form a group, whose load is a vector of bytes, tokens and rows, each as a fraction
of one shard's target capacity. A group is assigned to the shard whose residual capacity has the
highest dot product with that load, among the shards that still have room for its bytes.

The few heavy groups are assigned first, largest to smallest. The rest are hashed into buckets
(``lane``) that are packed in parallel, each into its own share of the remaining capacity. They are
processed in random order, so both long and short texts remain available to balance row counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfrank.functions import sql
from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.columns import WORD_PATTERN, text_or_empty_string
from shelfrank.operators.numbering import with_global_row_number
from shelfrank.operators.skew import skew_aware_join
from shelfrank.operators.windows import with_rank
from shelfrank.session import get_shuffle_partitions
from shelfrank.storage import checkpoint, create_local_df, store

_LOAD_COLUMNS = ["n_bytes", "n_tokens", "n_rows"]
_RESERVED_COLUMNS = ["doc_id", "size", "n_tokens", "shard", "slot"]

# A group is heavy if it exceeds this fraction of a shard, so there are at most 3 * 64 per shard.
_HEAVY_LOAD_FRACTION = 1 / 64


def assign_shards_by_dot_product(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each load to a shard in input order, updating ``residual`` in place.

    If no shard has room for a load's bytes, fall back to the shard with the most free bytes.
    """
    shards = np.empty(len(loads), np.int32)
    free_bytes = residual[:, 0]
    for index, load in enumerate(loads):
        fits = free_bytes >= load[0]
        scores = np.where(fits, residual @ load, -np.inf) if fits.any() else free_bytes
        shards[index] = shard = scores.argmax()
        residual[shard] -= load
    return shards


@dataclass(frozen=True)
class Sharder:
    """Distributes documents across ``n_shards`` shards, balancing bytes, tokens and rows.

    Identical texts go to the same shard unless their total size exceeds a shard's byte capacity,
    in which case the group is split evenly first. Bytes take priority when the objectives conflict.
    """

    n_shards: int = 16
    groups_per_lane: int = 50_000

    def assign(
        self,
        docs: DataFrame,
        carry: Sequence[Column | str] = (),
        tokens: Column | None = None,
    ) -> DataFrame:
        """Return (doc_id, the ``carry`` columns, size, n_tokens, shard, slot) for each document.

        ``size`` is the text's UTF-8 byte length plus 1 for a separator. ``tokens`` defaults to the
        word count; pass ``tokenizing.token_count`` to balance on a tokenizer's token counts.
        ``slot`` is the zero-based row number within a shard, ordered by ``doc_id``, nulls first.

        Null text is treated as empty, duplicate rows each get a slot, and ties are broken by text
        hash. Columns not in ``carry`` are ignored. Empty input produces empty output.
        """
        text = text_or_empty_string()
        n_tokens = (
            regexp_count(text, lit(WORD_PATTERN))
            if tokens is None
            else zeroifnull(tokens)
        )
        doc_sizes = docs.select(
            struct("doc_id", *carry).alias("doc"),
            xxhash64(text).alias("group"),
            (octet_length(text).cast("bigint") + 1).alias("size"),
            n_tokens.cast("bigint").alias("n_tokens"),
        )
        sharded = self._with_shard(store(doc_sizes, "shard-loads"))
        numbered = with_global_row_number(sharded, ["shard", "doc.doc_id", "group"])
        # One row per shard, so this is small enough to broadcast.
        shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
        return numbered.join(broadcast(shard_offsets), "shard").selectExpr(
            "doc.*", "size", "n_tokens", "shard", "position - first AS slot"
        )

    def write(self, docs: DataFrame, path: str, tokens: Column | None = None) -> None:
        """Write all columns to ``<path>/shard=<n>``; output columns replace same-named inputs."""
        carry_cols = [
            sql.name(name)
            for name in docs.columns
            if name.lower() not in _RESERVED_COLUMNS
        ]
        sorted_docs = self.assign(docs, carry_cols, tokens).sortWithinPartitions(
            "shard", "slot"
        )
        sorted_docs.write.partitionBy("shard").parquet(path)

    def _with_shard(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            "sum(size) AS n_bytes",
            "sum(n_tokens) AS n_tokens",
            "count(*) AS n_rows",
        ]
        groups = checkpoint(df.groupBy("group").agg(*map(expr, agg_exprs)))
        n_groups, *totals = groups.select(
            count("*"), *map(F.sum, _LOAD_COLUMNS)
        ).first()
        capacity = np.array([total or 1 for total in totals]) / self.n_shards
        load_fractions = (
            col(name) / float(c)
            for name, c in zip(_LOAD_COLUMNS, capacity, strict=True)
        )
        is_heavy = greatest(*load_fractions) > _HEAVY_LOAD_FRACTION

        residual = np.ones((self.n_shards, len(_LOAD_COLUMNS)))
        heavy_shards = self._place_heavy(groups.filter(is_heavy), capacity, residual)
        light_df = self._place_light(
            groups.filter(~is_heavy), n_groups, capacity, residual
        )
        heavy_df = create_local_df(
            df.sparkSession, heavy_shards.items(), "group bigint, shards array<int>"
        )
        joined = skew_aware_join(df, light_df.union(heavy_df), ["group"], "inner")

        unsplit_df = joined.filter("size(shards) = 1").selectExpr(
            *df.columns, "shards[0] AS shard"
        )
        if all(len(shards) == 1 for shards in heavy_shards.values()):
            return unsplit_df
        split_df = with_rank(
            checkpoint(joined.filter("size(shards) > 1")), ["group"], ["doc.doc_id"]
        )
        round_robin_expr = "shards[int((rank - 1) % size(shards))] AS shard"
        return unsplit_df.union(split_df.selectExpr(*df.columns, round_robin_expr))

    def _place_heavy(
        self, groups: DataFrame, capacity: np.ndarray, residual: np.ndarray
    ) -> dict[int, list[int]]:
        """Map each heavy group to one shard, or to several that receive its rows round-robin."""
        parts = []
        for group, *group_totals in groups.collect():
            load, n_rows = np.array(group_totals) / capacity, group_totals[-1]
            n_parts = (
                min(n_rows, math.ceil(load[0] / _HEAVY_LOAD_FRACTION))
                if load[0] > 1
                else 1
            )
            for part in range(n_parts):
                parts.append((group, load * len(range(part, n_rows, n_parts)) / n_rows))
        parts.sort(key=lambda part: (-part[1][0], part[0]))
        shards = assign_shards_by_dot_product(
            np.array([load for _, load in parts]), residual
        )
        shards_by_group: dict[int, list[int]] = {}
        for (group, _), shard in zip(parts, shards.tolist(), strict=True):
            shards_by_group.setdefault(group, []).append(shard)
        return shards_by_group

    def _place_light(
        self,
        groups: DataFrame,
        n_groups: int,
        capacity: np.ndarray,
        residual: np.ndarray,
    ) -> DataFrame:
        free_capacity = np.maximum(residual, np.finfo(float).eps)
        free_fractions = free_capacity / free_capacity.sum(axis=0)

        def pack_bucket(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by("group")
            loads = (
                np.column_stack([bucket[name].to_numpy() for name in _LOAD_COLUMNS])
                / capacity
            )
            # Permute shards per bucket so tie-breaking does not put all remainders on the same shards.
            order = np.random.default_rng(bucket["lane"][0].as_py()).permutation(
                self.n_shards
            )
            shards = order[
                assign_shards_by_dot_product(
                    loads, free_fractions[order] * loads.sum(axis=0)
                )
            ]
            return pa.table(
                {"group": bucket["group"], "shard": shards.astype(np.int32)}
            )

        n_buckets = max(1, math.ceil(n_groups / self.groups_per_lane))
        return (
            groups.withColumn("lane", hash_bucket(n_buckets, "group"))
            .repartition(get_shuffle_partitions(groups.sparkSession, n_buckets), "lane")
            .groupBy("lane")
            .applyInArrow(pack_bucket, "group bigint, shard int")
            .selectExpr("group", "array(shard) AS shards")
        )

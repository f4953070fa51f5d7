"""A hierarchical index for exact Hamming search in 64-bit codes (after Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Those bits are factored into their parent
node as a mask and a pattern, level by level. A search accumulates the Hamming distance to these
patterns as it descends, and prunes a subtree as soon as the distance exceeds the threshold.

To distribute the work, the bits are split into blocks. Codes within distance k differ in at most
k blocks, so there is one tree per combination of blocks and value of their bits: a *bucket*. Spark
sorts all buckets by Gray rank and splits them into *pages* of equal size. A task searches either
one page or a pair of pages from the same bucket, restricted to the codes that the other page's
root node does not prune. It returns only the edges needed to connect the matches it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from shelfrank.llm.batches import expand_ranges, find_run_starts
from shelfrank.operators.numbering import with_global_row_number
from shelfrank.operators.skew import skew_aware_join
from shelfrank.session import get_shuffle_partitions

CODE_BITS = 64

_FAN_OUT = 4
_VISIT_BATCH_SIZE = 2**14
_TARGET_BUCKET_SIZE = 256
_MAX_MATCHING_BLOCKS = 4
_BUCKET_KEYS = ["key_mask", "key"]


def find_hamming_edges(
    codes: DataFrame, n_codes: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return (node, parent) edges between the distinct ``code`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    masks = lit(build_key_masks(n_codes, max_distance)).cast("array<bigint>")
    entries = _with_gray_rank(codes).withColumn("key_mask", explode(masks))
    ordered = with_global_row_number(
        entries.selectExpr("*", "code & key_mask AS key"), [*_BUCKET_KEYS, "gray"]
    )
    paged = ordered.selectExpr(
        *_BUCKET_KEYS, "code", "position", f"position DIV {page_size} AS page"
    )
    cross_page = skew_aware_join(
        paged, _build_page_pairs(paged, max_distance), [*_BUCKET_KEYS, "page"], "inner"
    )
    candidates = cross_page.filter(
        f"bit_count(code & zeros | ~code & ones) <= {max_distance}"
    )
    same_page = paged.selectExpr("*", "page AS low", "page AS high")
    tiles = same_page.union(candidates.select(same_page.columns))

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        values = tile["code"].to_numpy()
        bucket_starts = np.union1d(
            *(find_run_starts(tile[name].to_numpy()) for name in _BUCKET_KEYS)
        )
        components = GrayForest(values.view(np.uint64), bucket_starts).groups(
            max_distance
        )
        min_codes = values.copy()
        np.minimum.at(min_codes, components, values)
        return pa.table({"node": values, "parent": min_codes[components]}).filter(
            values != min_codes[components]
        )

    return (
        tiles.repartition(
            get_shuffle_partitions(codes.sparkSession, n_codes / page_size),
            "low",
            "high",
        )
        .groupBy("low", "high")
        .applyInArrow(search_tile, "node bigint, parent bigint")
    )


def build_key_masks(n_codes: int, max_distance: int) -> list[int]:
    """Build signed bitmasks such that any two codes within ``max_distance`` match on at least one.

    Larger inputs get more and wider masks, which keeps buckets small without changing the result.
    """
    for n_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = max_distance + n_matching
        if n_codes <= _TARGET_BUCKET_SIZE * 2 ** (CODE_BITS * n_matching / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, CODE_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``gray``, the code's rank in Gray order, shifted into the signed range."""
    ranked = codes.selectExpr("code", "code AS gray")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.selectExpr(
            "code", f"gray ^ shiftrightunsigned(gray, {shift}) AS gray"
        )
    return ranked.selectExpr("code", "gray ^ shiftleft(1L, 63) AS gray")


def _build_page_pairs(paged: DataFrame, max_distance: int) -> DataFrame:
    """Return each page's candidate (low, high) pairs, with the other page's ``ones`` and ``zeros``."""
    page_masks = paged.groupBy(*_BUCKET_KEYS, "page").agg(
        expr("bit_and(code) AS ones"), expr("bit_and(~code) AS zeros")
    )
    other_masks = page_masks.toDF(
        *_BUCKET_KEYS, "other_page", "other_ones", "other_zeros"
    )
    min_distance_expr = "bit_count(ones & other_zeros | zeros & other_ones)"
    stack_args = "page, other_ones, other_zeros, other_page, ones, zeros"
    return (
        page_masks.join(other_masks.hint("merge"), _BUCKET_KEYS)
        .filter(f"page < other_page AND {min_distance_expr} <= {max_distance}")
        .selectExpr(*_BUCKET_KEYS, "page", "other_page", f"stack(2, {stack_args})")
        .toDF(*_BUCKET_KEYS, "low", "high", "page", "ones", "zeros")
    )


@dataclass
class _TreeLevel:
    """The nodes of one tree level: the bits each adds to its parent's, and its code and child ranges."""

    mask: np.ndarray
    pattern: np.ndarray
    first_code: np.ndarray
    last_code: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class GrayForest:
    """One search tree per bucket. Codes must be sorted in Gray order within each bucket."""

    def __init__(self, codes: np.ndarray, bucket_starts: np.ndarray) -> None:
        sizes = np.diff(bucket_starts, append=len(codes))
        self._codes = codes
        self._roots = np.repeat(np.arange(len(sizes)), sizes)
        indices = np.arange(len(codes))
        self._levels = [_TreeLevel(~np.zeros_like(codes), codes, indices, indices)]
        while sizes.max() > 1:
            child_level = self._levels[-1]
            starts = np.flatnonzero(
                expand_ranges(np.zeros_like(sizes), sizes) % _FAN_OUT == 0
            )
            counts = np.diff(starts, append=len(child_level.mask))
            ones = np.bitwise_and.reduceat(
                child_level.pattern & child_level.mask, starts
            )
            shared_mask = ones | np.bitwise_and.reduceat(
                ~child_level.pattern & child_level.mask, starts
            )
            child_level.mask &= ~np.repeat(shared_mask, counts)
            span = (
                child_level.first_code[starts],
                child_level.last_code[starts + counts - 1],
            )
            self._levels.append(_TreeLevel(shared_mask, ones, *span, starts, counts))
            sizes = -(-sizes // _FAN_OUT)

    def close_pairs(
        self, max_distance: int, union_find: _UnionFind | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-bucket codes within ``max_distance``, in batches of bounded size.

        The lower index comes first. A node is skipped if ``union_find`` already has all its codes
        in the query code's component.
        """
        all_indices = np.arange(len(self._codes))
        root_height = len(self._levels) - 1
        stack = [
            (
                root_height,
                all_indices,
                self._roots,
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            level = self._levels[height]
            diff_bits = (self._codes[queries] ^ level.pattern[nodes]) & level.mask[
                nodes
            ]
            distances = distances + np.bitwise_count(diff_bits)
            active = np.flatnonzero(
                (distances <= max_distance) & (level.last_code[nodes] > queries)
            )
            if union_find is not None:
                span = level.first_code[nodes[active]], level.last_code[nodes[active]]
                active = active[~union_find.covers(queries[active], *span)]
            if height == 0:
                yield queries[active], nodes[active]
                continue
            for start in range(0, len(active), _VISIT_BATCH_SIZE):
                batch = active[start : start + _VISIT_BATCH_SIZE]
                counts = level.n_children[nodes[batch]]
                children = expand_ranges(level.first_child[nodes[batch]], counts)
                batch = np.repeat(batch, counts)
                stack.append((height - 1, queries[batch], children, distances[batch]))

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each code with the lowest index in its connected component.

        Most redundant pairs are pruned, so a dense cluster does not take quadratic time.
        """
        union_find = _UnionFind(len(self._codes))
        # Search short distances first: they are cheap and already connect most of a cluster.
        for distance in sorted({max_distance // 4, max_distance // 2, max_distance}):
            for left, right in self.close_pairs(distance, union_find):
                union_find.join(left, right)
        return union_find.first


class _UnionFind:
    """Union-find over indices, in which ``first`` always holds the lowest index of each component."""

    def __init__(self, size: int) -> None:
        self.first = np.arange(size)
        self._runs = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.first[left] != self.first[right]).any():
            left = self.first[left[is_disjoint]]
            right = self.first[right[is_disjoint]]
            np.minimum.at(self.first, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.first[self.first]) != self.first).any():
                self.first = grandparents
            self._runs = np.cumsum(np.diff(self.first, prepend=0) != 0)

    def covers(
        self, members: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Check whether each member's component contains every index from its start to its end."""
        return (self._runs[starts] == self._runs[ends]) & (
            self.first[ends] == self.first[members]
        )

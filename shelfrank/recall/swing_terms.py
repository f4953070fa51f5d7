"""Per-task aggregation of Swing scores from shuffled item lists.

Each function yields *terms* (items, term, is_one_way): ``term`` is added to the score of every
pair in ``items``. A one-way term is a complete score and applies only to the first of its two items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrow import parent_row_indices
from shelfrank.recall.recommend import RANKING_DIGITS

_MAX_MATRIX_CELLS = 2**21
_MAX_EXPANDED_ROWS = 100_000
_ITEMS_PER_BATCH = 64

# Scores further apart than this keep their order when they are rounded for ranking.
_TIE_MARGIN = 2 * 10.0**-RANKING_DIGITS

# Parallel arrays of item pairs: (first item codes, second item codes, scores).
_Scores = tuple[np.ndarray, np.ndarray, np.ndarray]


def item_terms(
    visits: pa.RecordBatch, smoothing: float, k: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield complete scores of this task's unpopular items against popular and larger-id items.

    Each row of ``visits`` (weight, items, profile, start, end) has one user's items, of which this
    task scores ``items[start:end]``. Profile terms assume that two users share only popular items,
    so the first unpopular item that they share also yields a correction term.

    If ``k`` is set, each item is also scored against smaller-id items so that its scores can be
    ranked. The top-``k`` candidates are yielded as one-way terms.
    """
    # Item ids may have been downcast for the shuffle.
    list_type = visits["profile"].type
    ids, (unpopular_codes, popular_codes) = _factorize_lists(
        visits["items"].cast(list_type), visits["profile"]
    )
    is_popular = np.bincount(popular_codes, minlength=len(ids)) > 0
    item_lists = _merge_sorted_lists(
        (visits["items"], unpopular_codes), (visits["profile"], popular_codes)
    )
    offsets = visits["items"].offsets.to_numpy()[:-1]
    weights = visits["weight"].to_numpy()
    user_idx, positions = _expand_ranges(
        *(offsets + visits[name].to_numpy() for name in ("start", "end"))
    )
    order = unpopular_codes[positions].argsort()
    task_items, starts, counts = np.unique(
        unpopular_codes[positions[order]], True, return_counts=True
    )

    buffered, pruned = [], []
    for item, start, count in np.c_[task_items, starts, counts][counts >= 2]:
        users = user_idx[order[start : start + count]]
        columns, matrix = _build_shared_item_matrix(
            [item_lists[user] for user in users]
        )
        in_profile = is_popular[columns]
        user_weights = weights[users]
        is_popular_or_later = in_profile | (columns > item)
        is_scored = is_popular_or_later if k is None else columns != item
        profile_matrix, scored_matrix = matrix[:, in_profile], matrix[:, is_scored]
        earlier_matrix, later_matrix = (
            matrix[:, ~is_popular_or_later],
            matrix[:, is_popular_or_later & ~in_profile],
        )
        scores = np.zeros(scored_matrix.shape[1])
        for rows in _iter_chunk_slices(count, count):
            n_earlier, n_later, n_popular = (
                _count_overlaps(block[rows], block)
                for block in (earlier_matrix, later_matrix, profile_matrix)
            )
            pair_weights = np.triu(
                2 * np.outer(user_weights[rows], user_weights), rows.start + 1
            )
            terms = pair_weights / (
                smoothing + np.maximum(n_earlier + n_later + n_popular, 2)
            )
            scores += _sum_terms_by_column(terms, scored_matrix[rows], scored_matrix)
            if profile_matrix.shape[1] >= 2:
                left_idx, right_idx = pair_idx = np.nonzero(
                    (n_popular >= 2) & (n_earlier == 1) & (pair_weights > 0)
                )
                corrections = terms[pair_idx] - pair_weights[pair_idx] / (
                    smoothing + n_popular[pair_idx]
                )
                for chunk in _iter_chunk_slices(len(left_idx), profile_matrix.shape[1]):
                    is_shared = (
                        profile_matrix[rows][left_idx[chunk]]
                        & profile_matrix[right_idx[chunk]]
                    )
                    shared_codes = columns[in_profile][
                        np.flatnonzero(is_shared) % is_shared.shape[1]
                    ]
                    yield _terms(
                        ids.take(shared_codes),
                        is_shared.sum(axis=1),
                        corrections[chunk],
                    )
        first_codes = np.full(len(scores), item)
        second_codes = columns[is_scored]
        buffered.append((first_codes, second_codes, scores))
        if k is not None:
            # Popular items are not assigned to a task, so emit the reverse pairs for them here.
            needs_reverse = is_popular[second_codes]
            buffered.append(
                (
                    second_codes[needs_reverse],
                    first_codes[needs_reverse],
                    scores[needs_reverse],
                )
            )
        if len(buffered) >= _ITEMS_PER_BATCH:
            if k is None:
                yield _build_pair_terms_batch(ids, *_concat_scores(buffered))
            else:
                pruned.append(_prune_to_top_k_candidates(buffered, k))
            buffered = []
    if k is None and buffered:
        yield _build_pair_terms_batch(ids, *_concat_scores(buffered))
    elif pruned or buffered:
        yield _build_pair_terms_batch(
            ids, *_prune_to_top_k_candidates(pruned + buffered, k), is_one_way=True
        )


def subset_terms(
    profiles: pa.RecordBatch, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Yield terms for the itemsets made of both ``head`` items and any subset of the ``tail``.

    Each itemset S adds c(|S| - 2) (W ** 2 - Q) to all its item pairs. W and Q sum ``weight`` and
    ``self_pairs`` over the users who have S, so W ** 2 - Q covers their ordered pairs. With
    a = smoothing + 2 and c(m) = (-1) ** m m! / (a (a + 1) ... (a + m)), the coefficients c of all
    subsets of n additional shared items sum to exactly 1 / (a + n). An itemset with only one user
    contributes nothing and is not extended.
    """
    ids, (head_codes, tail_codes) = _factorize_lists(profiles["head"], profiles["tail"])
    offsets = profiles["tail"].offsets.to_numpy()
    measures = [
        profiles[name].to_numpy() for name in ("n_users", "weight", "self_pairs")
    ]

    def expand_itemsets(itemsets, itemset_idx, row_idx, starts, coefficient):
        n_users, weight, self_pairs = (
            np.bincount(itemset_idx, values[row_idx]) for values in measures
        )
        is_shared, size = n_users >= 2, itemsets.shape[1]
        yield itemsets[is_shared], coefficient * (weight**2 - self_pairs)[is_shared]
        extendable = np.flatnonzero(
            is_shared[itemset_idx] & (starts < offsets[row_idx + 1])
        )
        extendable = extendable[itemset_idx[extendable].argsort()]
        split_points = np.unique(
            itemset_idx[extendable].searchsorted(
                itemset_idx[extendable[::_MAX_EXPANDED_ROWS]]
            )
        )
        coefficient *= (1 - size) / (smoothing + size + 1)
        for chunk in np.split(extendable, split_points)[1:]:
            parent_idx, positions = _expand_ranges(
                starts[chunk], offsets[row_idx[chunk] + 1]
            )
            keys, inverse = np.unique_inverse(
                itemset_idx[chunk[parent_idx]] * len(ids) + tail_codes[positions]
            )
            supersets = np.c_[itemsets[keys // len(ids)], keys % len(ids)]
            yield from expand_itemsets(
                supersets,
                inverse,
                row_idx[chunk[parent_idx]],
                positions + 1,
                coefficient,
            )

    keys, inverse = np.unique_inverse(head_codes[::2] * len(ids) + head_codes[1::2])
    head_itemsets = np.column_stack(divmod(keys, len(ids)))
    rows = np.arange(len(profiles))
    pair_keys = np.empty(0, np.int64)
    sums = np.empty(0)
    for itemsets, terms in expand_itemsets(
        head_itemsets, inverse, rows, offsets[:-1], 1 / (smoothing + 2)
    ):
        low, high = np.triu_indices(itemsets.shape[1], 1)
        for chunk in _iter_chunk_slices(len(itemsets), len(low)):
            new_keys = itemsets[chunk, low] * len(ids) + itemsets[chunk, high]
            pair_keys, pair_idx = np.unique_inverse(np.r_[pair_keys, new_keys.ravel()])
            sums = np.bincount(pair_idx, np.r_[sums, terms[chunk].repeat(len(low))])
    yield _build_pair_terms_batch(ids, *divmod(pair_keys, len(ids)), sums)


def long_profile_terms(
    tile: pa.RecordBatch, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Yield the terms that profile pairs add to one item's scores with the items listed after it.

    Every profile in the tile has that item at index ``place``. Each long profile flagged ``is_own``
    is paired with each profile flagged ``is_other``. ``within`` is the total weight of the user
    pairs within a single profile.
    """
    ids, (codes,) = _factorize_lists(tile["profile"])
    offsets = tile["profile"].offsets.to_numpy()
    positions = tile["place"].to_numpy()
    is_left, is_right, is_long, weights, within_weights = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("is_own", "is_other", "is_long", "weight", "within")
    )
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(is_right)
    row_idx = parent_row_indices(tile["profile"])
    is_after = np.arange(len(codes)) > (offsets[:-1] + positions)[row_idx]
    is_later_item = np.bincount(codes[is_after], minlength=len(ids)) > 0
    is_shared = np.bincount(codes) >= 2
    within_terms = (
        (is_left & is_right) * within_weights / (smoothing + np.diff(offsets))
    )
    scores = np.bincount(codes[is_after], within_terms[row_idx[is_after]], len(ids))
    # Two long profiles are paired in both orders, but a long and a short one only once.
    right_weights = np.where(is_long, weights, 2 * weights)[right_idx]
    for chunk in _iter_chunk_slices(len(left_idx), len(tile)):
        rows = left_idx[chunk]
        columns = np.unique(codes[_expand_ranges(offsets[rows], offsets[rows + 1])[1]])
        columns = columns[is_shared[columns]]
        matrix = _build_indicator_matrix(row_idx, codes, len(tile), columns)
        terms = np.outer(weights[rows], right_weights) * (rows[:, None] != right_idx)
        terms /= smoothing + np.maximum(
            _count_overlaps(matrix[rows], matrix[right_idx]), 2
        )
        scored_matrix = matrix[:, is_later_item[columns]]
        scores[columns[is_later_item[columns]]] += _sum_terms_by_column(
            terms, scored_matrix[rows], scored_matrix[right_idx]
        )
    scored_codes = np.flatnonzero(scores)
    yield _build_pair_terms_batch(
        ids,
        np.full(len(scored_codes), codes[positions[0]]),
        scored_codes,
        scores[scored_codes],
    )


def _concat_scores(chunks: list[_Scores]) -> _Scores:
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _prune_to_top_k_candidates(chunks: list[_Scores], k: int) -> _Scores:
    """Drop pairs that cannot be in their first item's top ``k``, however scores are rounded."""
    first_codes, second_codes, scores = _concat_scores(chunks)
    order = np.lexsort((second_codes, -scores, first_codes))
    first_codes, second_codes, scores, k = (
        first_codes[order],
        second_codes[order],
        scores[order],
        max(k, 1),
    )
    kth_idx = first_codes.searchsorted(first_codes) + k - 1
    beyond_k = np.flatnonzero(np.arange(len(order)) > kth_idx)
    is_below_cutoff = scores[beyond_k] < scores[kth_idx[beyond_k]] - _TIE_MARGIN
    drop_idx = beyond_k[is_below_cutoff | (scores[beyond_k] == scores[beyond_k - k])]
    return tuple(
        np.delete(values, drop_idx) for values in (first_codes, second_codes, scores)
    )


def _factorize_lists(*columns: pa.ListArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct ids and each column's flattened values as indices into them."""
    flattened = [column.flatten() for column in columns]
    ids = pa.chunked_array(flattened).unique().sort()
    return ids, [
        pc.index_in(values, ids).to_numpy().astype(np.int64) for values in flattened
    ]


def _merge_sorted_lists(*columns: tuple[pa.ListArray, np.ndarray]) -> list[np.ndarray]:
    """Merge the codes from each row's lists into one sorted array per row."""
    keys = np.concatenate(
        [parent_row_indices(lists) << 32 | codes for lists, codes in columns]
    )
    keys.sort()
    keys &= 2**32 - 1
    offsets = sum(lists.offsets.to_numpy() for lists, _ in columns).tolist()
    return [keys[start:end] for start, end in pairwise(offsets)]


def _build_shared_item_matrix(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the items in at least two sorted lists, and a list-by-item indicator matrix."""
    sizes = np.array([len(item_list) for item_list in lists])
    longest_idx = sizes.argmax()
    if sizes[longest_idx] > 0.9 * sizes.sum():
        # Only binary-search a list that is far longer than the others, to avoid quadratic cost.
        longest = lists[longest_idx]
        other_items = np.unique(
            np.concatenate(lists[:longest_idx] + lists[longest_idx + 1 :])
        )
        matches = other_items[
            longest.take(longest.searchsorted(other_items), mode="clip") == other_items
        ]
        lists, sizes[longest_idx] = [
            *lists[:longest_idx],
            matches,
            *lists[longest_idx + 1 :],
        ], len(matches)
    keys = np.sort(np.concatenate(lists) << 32 | np.arange(len(lists)).repeat(sizes))
    items = keys >> 32
    duplicate_idx = np.flatnonzero(items[1:] == items[:-1])
    columns, column_idx = np.unique(items[duplicate_idx], return_inverse=True)
    matrix = np.zeros((len(lists), len(columns)), bool, order="F")
    for shared_keys in (keys[duplicate_idx], keys[duplicate_idx + 1]):
        matrix[shared_keys & (2**32 - 1), column_idx] = True
    return columns, matrix


def _build_indicator_matrix(
    row_idx: np.ndarray, codes: np.ndarray, n_rows: int, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(columns)), bool)
    in_columns = np.isin(codes, columns)
    matrix[row_idx[in_columns], columns.searchsorted(codes[in_columns])] = True
    return matrix


def _count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``."""
    counts = np.zeros((len(left), len(right)))
    for chunk in _iter_chunk_slices(left.shape[1], max(counts.shape)):
        counts += (
            left[:, chunk].astype(np.float32) @ right[:, chunk].astype(np.float32).T
        )
    return counts


def _sum_terms_by_column(
    terms: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each column, sum ``terms`` over the (left, right) row pairs that both have it set."""
    sums = np.zeros(left.shape[1])
    for chunk in _iter_chunk_slices(len(sums), max(terms.shape)):
        sums[chunk] = (terms @ right[:, chunk].astype(float) * left[:, chunk]).sum(
            axis=0
        )
    return sums


def _iter_chunk_slices(length: int, width: int) -> Iterator[slice]:
    """Slice a ``length`` x ``width`` matrix along ``length`` into chunks of bounded size."""
    step = max(_MAX_MATRIX_CELLS // width, 1)
    return (slice(start, start + step) for start in range(0, length, step))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, end) ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.arange(len(sizes)).repeat(sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - sizes.cumsum())[range_idx]


def _build_pair_terms_batch(
    ids: pa.Array,
    first_codes: np.ndarray,
    second_codes: np.ndarray,
    terms: np.ndarray,
    is_one_way: bool = False,
) -> pa.RecordBatch:
    items = ids.take(np.c_[first_codes, second_codes].ravel())
    return _terms(items, np.full(len(terms), 2), terms, is_one_way)


def _terms(
    items: pa.Array, sizes: np.ndarray, terms: np.ndarray, is_one_way: bool = False
) -> pa.RecordBatch:
    item_lists = pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()], items)
    flags = np.full(len(terms), is_one_way)
    return pa.record_batch({"items": item_lists, "term": terms, "is_one_way": flags})

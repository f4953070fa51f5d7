"""Aggregate user co-occurrences into the shared items of each user pair, within a single task.

Each input row is (n_items, user_id, profile, item_id, partners, sizes, profiles). The last three
columns are parallel arrays with one element per co-occurrence of the user with another user.
``profiles`` is empty if the user has no profile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrow import parent_row_indices


def pairs_of_visits(table: pa.Table) -> pa.Table:
    """Return the user pairs that share at least two ``items``.

    ``table`` must contain all rows for each of its users. The first ``n_met`` items of a pair come
    from direct co-occurrences on ``item_id``; the rest are the intersection of the two profiles.
    """
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    row_idx = parent_row_indices(columns["partners"])
    other_user_ids = columns["partners"].flatten()
    pair_keys = _pack_int_pair(
        _factorize_ids(columns["user_id"])[row_idx], _factorize_ids(other_user_ids)
    )
    unique_pairs, pair_idx = np.unique(pair_keys, return_inverse=True)
    representative_idx = np.empty(len(unique_pairs), np.int64)
    representative_idx[pair_idx] = np.arange(len(pair_idx))

    direct_idx = np.flatnonzero(
        columns["item_id"].is_valid().to_numpy(zero_copy_only=False)[row_idx]
    )
    profile_match_idx, profile_items = _find_shared_items(
        columns, row_idx, representative_idx[pair_idx] == np.arange(len(pair_idx))
    )
    items = pa.concat_arrays(
        [columns["item_id"].take(row_idx[direct_idx]), profile_items]
    )
    item_pair_idx = pair_idx[np.concatenate([direct_idx, profile_match_idx])]
    n_shared = np.bincount(item_pair_idx, minlength=len(unique_pairs))
    valid_pair_idx = np.flatnonzero(n_shared >= 2)
    valid_item_idx = np.flatnonzero(n_shared[item_pair_idx] >= 2)
    items_by_pair = items.take(
        valid_item_idx[item_pair_idx[valid_item_idx].argsort(kind="stable")]
    )
    cooccurrence_idx = representative_idx[valid_pair_idx]
    return pa.table(
        {
            "user_id": columns["user_id"].take(row_idx[cooccurrence_idx]),
            "other_user_id": other_user_ids.take(cooccurrence_idx),
            "n_items": columns["n_items"].take(row_idx[cooccurrence_idx]),
            "other_n_items": columns["sizes"].flatten().take(cooccurrence_idx),
            "n_met": np.bincount(pair_idx[direct_idx], minlength=len(unique_pairs))[
                valid_pair_idx
            ],
            "items": pa.ListArray.from_arrays(
                np.r_[0, n_shared[valid_pair_idx].cumsum()], items_by_pair
            ),
        }
    )


def _find_shared_items(
    columns: dict[str, pa.Array], row_idx: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Intersect the two users' profiles for each selected co-occurrence.

    Returns parallel arrays of co-occurrence indices and shared items.
    """
    user_profiles = columns["profile"]
    other_profiles = columns["profiles"].flatten()
    cooccurrence_idx = np.flatnonzero(
        user_profiles.value_lengths().to_numpy()[row_idx]
    )[parent_row_indices(other_profiles)]
    user_items = user_profiles.flatten()
    other_items = other_profiles.flatten()
    user_item_codes, other_item_codes = np.split(
        _factorize_ids(pa.concat_arrays([user_items, other_items])), [len(user_items)]
    )
    in_user_profile = np.isin(
        _pack_int_pair(row_idx[cooccurrence_idx], other_item_codes),
        _pack_int_pair(parent_row_indices(user_profiles), user_item_codes),
    )
    is_shared = in_user_profile & is_selected[cooccurrence_idx]
    return cooccurrence_idx[is_shared], other_items.filter(is_shared)


def _factorize_ids(ids: pa.Array) -> np.ndarray:
    """Dictionary-encode ids of any type as dense, zero-based integer codes."""
    return ids.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pack_int_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low

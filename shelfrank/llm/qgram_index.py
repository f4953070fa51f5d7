"""Approximate passage matching with q-gram filtering (Rasmussen et al., 2006).

By the q-gram lemma, a window of m characters that matches with at most k edits preserves at least
m + 1 - q (k + 1) of its q-grams, and they lie on k + 1 adjacent diagonals. If diagonal bands
overlap by k, every such match is therefore fully contained in a band. Shared q-grams are counted
per band, and only bands that reach the threshold are aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfrank.llm.batches import (
    SPACE,
    to_code_points,
    expand_ranges,
    folding_table,
    iter_ngram_hashes,
)

_BAND_BITS = 5
_BAND_STEP = 1 << _BAND_BITS
_POSITION_BITS = 32
_CHARS_AT_ONCE = 2**18
_HITS_AT_ONCE = 2**21
_ALIGNMENT_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage. Case, punctuation and whitespace are ignored.

    A passage matches if any of its windows matches with at most ``error_rate`` edits per character.
    Windows start every ``stride`` characters and the last ends at the end of the passage, so any
    copied substring of ``window + stride - 1`` characters is found. A passage shorter than a window
    is matched in full. Passages shorter than ``min_length`` never match, to avoid false positives.
    """

    window: int = 80
    stride: int = 10
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 32

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_length, self.window + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError("some window could match without a shared q-gram; lower q")

    def window_starts(self, start: int, end: int) -> list[int]:
        """Return the window start offsets for the passage from ``start`` to ``end``."""
        return [
            *range(start, end - self.window, self.stride),
            max(start, end - self.window),
        ]

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each window length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams shared by any match within the edit budget."""
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


@dataclass(frozen=True)
class _NormalizedTexts:
    """Concatenated normalized texts, with one space between words and after each text.

    Text ``i`` is ``codes[starts[i]:ends[i]]``; ``origin`` maps positions to offsets in the raw text.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw_places: np.ndarray
    raw_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], table: np.ndarray) -> _NormalizedTexts:
        codes = table.take(to_code_points(" ".join([*texts, ""])))
        in_word = codes != SPACE
        raw_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        raw_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(raw_positions, raw_bounds)
        ends = np.maximum(bounds[1:] - 1, bounds[:-1])
        return cls(
            codes.take(raw_positions), bounds[:-1], ends, raw_positions, raw_bounds
        )

    def owner(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def origin(self, places: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        clipped = np.clip(places, self.starts[text_ids], self.ends[text_ids] - 1)
        return self.raw_places[clipped] - self.raw_starts[text_ids]


class QGramIndex:
    """Inverted index of q-gram positions, used to search texts for passage windows."""

    def __init__(self, passages: Sequence[str], rule: MatchRule) -> None:
        self._rule, self._table = rule, folding_table()
        self._passages = normalized = _NormalizedTexts.of(passages, self._table)
        windows = [
            (window_start, min(window_start + rule.window, end))
            for start, end in zip(
                normalized.starts.tolist(), normalized.ends.tolist(), strict=True
            )
            if end - start >= rule.min_length
            for window_start in rule.window_starts(start, end)
        ]
        self._window_starts, self._window_ends = (
            np.array(windows, np.int64).reshape(-1, 2).T.copy()
        )
        self._overlap = int(rule.budget(np.array(rule.window)))

        offsets = np.arange(max(len(normalized.codes) - rule.q + 1, 0))
        passage_ids = normalized.owner(offsets)
        lengths = np.minimum(normalized.ends - normalized.starts, rule.window)[
            passage_ids
        ]
        self._needed = rule.shared_grams(lengths).astype(np.int32)
        offsets = offsets[
            (lengths >= rule.min_length)
            & (offsets + rule.q <= normalized.ends[passage_ids])
        ]
        self._least_needed = int(self._needed[offsets].min(initial=rule.window))

        # Hash collisions only add false-positive hits, which alignment then rejects.
        self._slot_bits = min(len(offsets).bit_length() + 4, 23)
        slots = self._slots(normalized.codes)[offsets]
        self._places = offsets[np.argsort(slots, kind="stable")].astype(np.int32)
        counts = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = counts > 0
        self._slot_starts = np.r_[0, np.cumsum(counts)].astype(np.int32)

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return one (text, passage, start, end, edits) row for each window matched in a band."""
        normalized = _NormalizedTexts.of(texts, self._table)
        matches = [np.empty((0, 5), np.int64)]
        for text_offsets, passage_offsets in self._hits(normalized.codes):
            candidates = self._candidates(normalized, text_offsets, passage_offsets)
            for start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(
                        normalized, candidates[start : start + _ALIGNMENT_BATCH_SIZE]
                    )
                )
        return np.concatenate(matches)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        [hashes] = deque(iter_ngram_hashes(codes, self._rule.q), maxlen=1)
        return hashes >> np.uint32(32 - self._slot_bits)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets of shared q-grams, in chunks that overlap by the maximum match length."""
        max_match_length = self._rule.window + self._overlap
        pending = [
            (start, _CHARS_AT_ONCE) for start in range(0, len(codes), _CHARS_AT_ONCE)
        ]
        while pending:
            start, length = pending.pop()
            slots = self._slots(codes[start : start + length + max_match_length])
            offsets = np.flatnonzero(self._occupied.take(slots))
            slot_starts = self._slot_starts.take(slots[offsets])
            counts = self._slot_starts.take(slots[offsets] + 1) - slot_starts
            if counts.sum() > _HITS_AT_ONCE and length > max_match_length:
                pending += [(start, length // 2), (start + length // 2, length // 2)]
            else:
                yield np.repeat(offsets + start, counts), self._places[
                    expand_ranges(slot_starts, counts)
                ]

    def _candidates(
        self, texts: _NormalizedTexts, text_offsets: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return distinct (text, window, lowest diagonal) rows for bands with enough window hits."""
        diagonals, keys = text_offsets - places, []
        for band_offset in range(-(-self._overlap // _BAND_STEP) + 1):
            in_band = (diagonals & (_BAND_STEP - 1)) + (
                band_offset - 1
            ) * _BAND_STEP < self._overlap
            bands = (diagonals[in_band] >> _BAND_BITS) - band_offset
            keys.append((bands << _POSITION_BITS) + places[in_band])
        keys = np.sort(np.concatenate(keys))

        # In (band, offset) order, n hits share a window only if hit i + n - 1 is near hit i.
        max_gap = self._rule.window - self._rule.q
        lead_keys = keys[self._least_needed - 1 :]
        first_hits = np.flatnonzero(lead_keys - keys[: len(lead_keys)] <= max_gap)
        bands, places = np.divmod(keys[first_hits], 1 << _POSITION_BITS)
        last_hits = first_hits + self._needed[places] - 1
        gaps = np.where(
            last_hits < len(keys),
            keys.take(last_hits, mode="clip") - keys[first_hits],
            max_gap + 1,
        )

        first_window = np.searchsorted(self._window_ends, places + gaps + self._rule.q)
        counts = np.maximum(
            np.searchsorted(self._window_starts, places, side="right") - first_window, 0
        )
        pairs = np.unique(
            (np.repeat(bands, counts) << _POSITION_BITS)
            + expand_ranges(first_window, counts)
        )
        bands, windows = np.divmod(pairs, 1 << _POSITION_BITS)

        # A band may span several texts; each text is aligned separately.
        diagonals = bands * _BAND_STEP
        first_text = np.maximum(
            texts.owner(diagonals + self._window_starts[windows]), 0
        )
        last_text = texts.owner(
            diagonals + self._window_ends[windows] + _BAND_STEP + self._overlap
        )
        counts = last_text - first_text + 1
        regions = np.repeat(np.column_stack([windows, diagonals]), counts, axis=0)
        return np.column_stack([expand_ranges(first_text, counts), regions])

    def _align(self, texts: _NormalizedTexts, candidates: np.ndarray) -> np.ndarray:
        """Match full windows to text substrings by banded edit distance, vectorized over candidates.

        Each DP cell encodes ``edits * width + the diagonal where its alignment started``.
        """
        text_ids, windows, diagonals = candidates.T
        window_starts = self._window_starts[windows]
        lengths = self._window_ends[windows] - window_starts
        band_starts = window_starts + diagonals
        max_edits = self._rule.budget(lengths)
        width = _BAND_STEP + self._overlap

        offsets = band_starts + np.arange(lengths.max() + width)[:, None]
        in_bounds = (offsets >= texts.starts[text_ids]) & (
            offsets < texts.ends[text_ids]
        )
        text_codes = texts.codes.take(offsets, mode="clip") * in_bounds
        band_offsets = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(band_offsets, len(candidates), axis=1)
        active = np.arange(len(candidates))
        matches = [np.empty((0, 5), np.int64)]
        for row in range(lengths.max()):
            mismatch = (
                text_codes[row : row + width, active]
                != self._passages.codes[window_starts[active] + row]
            )
            next_cells = cells + mismatch * np.int32(width)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - band_offsets * width)
                + band_offsets * width
            )

            edits, start_diagonals = np.divmod(cells.min(axis=0), width)
            within_budget = edits <= max_edits[active]
            complete = lengths[active] == row + 1
            if (matched := within_budget & complete).any():
                match_ids = active[matched]
                text_id = text_ids[active[matched]]
                start = texts.origin(
                    band_starts[match_ids] + start_diagonals[matched], text_id
                )
                end = (
                    texts.origin(
                        band_starts[match_ids] + row + cells[:, matched].argmin(axis=0),
                        text_id,
                    )
                    + 1
                )
                passage_id = self._passages.owner(window_starts[match_ids])
                matches.append(
                    np.column_stack([text_id, passage_id, start, end, edits[matched]])
                )
            active = active[within_budget & ~complete]
            cells = cells[:, within_budget & ~complete]
            if not len(active):
                break
        return np.concatenate(matches)

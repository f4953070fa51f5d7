"""Tests for token encoding, the length histogram and packing against the reference tokenizer."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm import tokenizing
from shelfrank.llm.packing import OpenWindows, SequencePacker
from shelfrank.llm.token_counts import LengthHistogram
from shelfrank.llm.tokenizing import TokenEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

WORD_BPE = resolve_tokenizer_path("word_bpe_49k.json")
TRICKY_PIECES = [
    *" \t\n\x0b\x1c\x85\xa0'.,Σsé\u0301İ1ÀßÿA×",
    "ll",
    "The",
    "<|endoftext|>",
]


def encode_token_ids(texts, path=WORD_BPE):
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encoded]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def rows():
    return [(n, prose(n, n * 7 % 150)) for n in range(400)] + make_edge_case_rows()


@pytest.fixture(scope="module")
def ids(rows):
    return encode_token_ids([text or "" for _, text in rows])


@pytest.fixture(scope="module")
def both_encoders():
    return TokenEncoder(WORD_BPE), Tokenizer.from_file(WORD_BPE)


@settings(deadline=None, max_examples=300)
@given(
    pieces=st.lists(st.sampled_from(TRICKY_PIECES) | st.text(max_size=3), max_size=12)
)
def test_per_word_encoding_matches_tokenizer(both_encoders, pieces):
    (encoder, tokenizer), text = both_encoders, "".join(pieces)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_whitespace_preserving_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 4_000)
    texts = [*map(prose, range(5)), *EDGE_CASE_TEXTS[1:]]
    encoder = TokenEncoder(resolve_tokenizer_path(name))
    actual = [encoder.encode(pa.array([text]))[0].as_py() for text in texts]
    assert actual == encode_token_ids(texts, resolve_tokenizer_path(name))


def test_histogram_statistics_match_raw_lengths(spark, rows, ids):
    lengths = np.sort([len(token_ids) for token_ids in ids])
    histogram = LengthHistogram.of(
        with_conflicting_columns(documents(spark, rows)), WORD_BPE
    )

    def compute_truncation_stats(limit):
        return (
            limit,
            int(np.minimum(lengths, limit).sum()),
            int((lengths > limit).sum()),
        )

    assert collect_sorted_rows(histogram.totals()) == [(len(rows), lengths.sum())]
    limits = [*range(400), 10**9]
    assert_same_rows(
        histogram.truncated(limits), list(map(compute_truncation_stats, limits))
    )
    table_df = histogram.table().select(
        "n_tokens", "kept_tokens", "truncated_docs", "quantile"
    )
    expected = [
        (*compute_truncation_stats(n), np.mean(lengths <= n).item())
        for n in set(lengths.tolist())
    ]
    assert_same_rows(table_df, expected)
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    ranks = [max(math.ceil(quantile * len(rows)) - 1, 0) for quantile in quantiles]
    assert_same_rows(
        histogram.quantiles(quantiles), list(zip(quantiles, lengths[ranks].tolist()))
    )


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(fill_levels):
        return sum(n * n for fill, n in Counter(fill_levels).items() if 0 < fill < 20)

    rng, windows, fill_levels = Random(0), OpenWindows(20, 1), []
    for _ in range(400):
        length, candidates = rng.randint(1, 20), [*fill_levels, 0]
        feasible = (n for n, fill in enumerate(candidates) if fill + length <= 20)
        outcomes = (
            [*candidates[:n], candidates[n] + length, *candidates[n + 1 :]]
            for n in feasible
        )
        min_cost = min(map(sum_of_squares, outcomes))
        window_idx, offset = windows.place(length)
        assert offset == candidates[window_idx]
        candidates[window_idx] += length
        fill_levels = [fill for fill in candidates if fill]
        assert sum_of_squares(fill_levels) == min_cost and max(fill_levels) <= 20


def test_documents_round_trip_through_packed_sequences(spark, rows, ids):
    packer = SequencePacker(
        WORD_BPE, end_id=1, window=256, level_tokens=4, docs_per_lane=150
    )
    packed_df = packer.pack(with_conflicting_columns(documents(spark, rows)))
    sequences = {
        row.sequence_id: row for row in packer.sequences(packed_df, pad_id=7).collect()
    }
    chunks, end_offsets = [], Counter()
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
        chunk_ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        chunks.append((chunk.doc_id, chunk.doc_tokens, chunk.start, chunk_ids))
    expected = [
        (doc_id, len(token_ids) + 1, start, [*token_ids[start : start + 256], 1][:256])
        for (doc_id, _), token_ids in zip(rows, ids, strict=True)
        for start in range(0, len(token_ids) + 1, 256)
    ]
    assert_same_rows(chunks, expected)
    for sequence_id, sequence in sequences.items():
        assert unpack_token_ids(sequence.ids)[end_offsets[sequence_id] :] == [7] * (
            256 - sequence.n_tokens
        )


def test_padding_is_small_and_does_not_depend_on_partitioning(spark, rows):
    packer = SequencePacker(WORD_BPE, 1, window=512, level_tokens=4)
    docs_df = documents(spark, rows[:400])
    packed_df = packer.pack(docs_df)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        packer.pack(docs_df.repartition(5))
    )
    assert (
        packed_df.selectExpr("sum(length) / count(DISTINCT sequence_id) / 512").first()[
            0
        ]
        > 0.95
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_duplicates_are_distributed_evenly_across_lanes(spark, hot_id):
    rows = [(100 + n, prose(n, 9)) for n in range(800)] + [(hot_id, prose(0, 9))] * 400
    packed_pdf = (
        SequencePacker(WORD_BPE, 1, docs_per_lane=150)
        .pack(documents(spark, rows))
        .toPandas()
    )
    chunks_per_lane = (packed_pdf.sequence_id % 8).value_counts()
    assert len(packed_pdf) == len(rows) and chunks_per_lane.max() < 1.3 * 150
    assert not packed_pdf.duplicated(["sequence_id", "offset"]).any()


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    histogram = LengthHistogram.of(docs_df, WORD_BPE)
    assert histogram.table().isEmpty() and collect_sorted_rows(histogram.totals()) == [
        (0, 0)
    ]
    assert SequencePacker(WORD_BPE, 1).pack(docs_df).isEmpty()

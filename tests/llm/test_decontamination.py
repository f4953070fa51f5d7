"""Test the q-gram filter against brute-force alignment, and Decontaminator on injected passages."""

import re
from random import Random

import numpy as np
import pytest

from shelfrank.llm import decontamination, qgram_index
from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.qgram_index import MatchRule, QGramIndex
from shelfrank.storage import create_local_df, store
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

BENCHMARK_ITEMS = [prose(100 + n, 35) for n in range(4)]


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    text_chars = np.array(list(text), dtype="U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def reference_matches(texts, passages, rule):
    matches = {}
    for p, passage in enumerate(" ".join(passage.split()) for passage in passages):
        last_start = max(len(passage) - rule.window, 0)
        windows = [
            passage[i : i + rule.window]
            for i in [*range(0, last_start, rule.stride), last_start]
        ]
        for t, text in enumerate(" ".join(text.split()) for text in texts):
            edits = min(min_substring_edit_distance(window, text) for window in windows)
            if (
                len(passage) >= rule.min_length
                and edits <= len(windows[0]) * rule.error_rate
            ):
                matches[t, p] = edits
    return matches


def apply_random_edits(text, n_edits, rng, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "rule, alphabet",
    [
        (MatchRule(), "abcd "),
        (MatchRule(24, 5, 0.2, 3, 12), "abc "),
        (MatchRule(200, 50, 0.25, 3, 40), "abcdefgh "),
    ],
)
@pytest.mark.parametrize("in_stretches", [False, True])
def test_qgram_search_matches_brute_force(rule, alphabet, in_stretches, monkeypatch):
    if in_stretches:
        monkeypatch.setattr(qgram_index, "_CHARS_AT_ONCE", 512)
        monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", 200)
    rng = Random(1)

    def random_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    passages = [random_text(2 * rule.window) + "abcabcabcabc" for _ in range(6)] + [""]
    texts = ["", " "]
    for _ in range(50):
        excerpt = rng.choice(passages[:-1])[rng.choice([0, 0, 5]) :]
        n_edits = rng.randint(0, int(2.5 * rule.error_rate * len(excerpt)))
        prefix, suffix = (random_text(rng.choice([0, 60])) for _ in range(2))
        texts.append(
            prefix + apply_random_edits(excerpt, n_edits, rng, alphabet) + suffix
        )

    matches = {}
    for text_idx, passage_idx, _, _, edits in (
        QGramIndex(passages, rule).search(texts).tolist()
    ):
        matches[text_idx, passage_idx] = min(
            edits, matches.get((text_idx, passage_idx), edits)
        )
    assert matches == reference_matches(texts, passages, rule)
    assert 10 < len({text_idx for text_idx, _ in matches}) < len(texts)


def test_matches_do_not_span_document_boundaries():
    item = BENCHMARK_ITEMS[0][:90]
    assert not len(QGramIndex([item], MatchRule()).search([item[:45], item[45:]]))


def test_searches_repetitive_text_in_bounded_memory():
    matches = QGramIndex(["ab" * 100], MatchRule()).search(["ab" * 20_000])
    assert matches[:, 2].min() == 0 and matches[:, 3].max() >= 39_900


def test_rejects_rule_without_lossless_filter():
    with pytest.raises(ValueError, match="lower q"):
        MatchRule(error_rate=0.2)


@pytest.mark.parametrize("block_chars", [10**6, 400])
def test_finds_injected_passages_at_correct_offsets(spark, block_chars):
    uppercased = re.sub(r"\W+", " -- ", BENCHMARK_ITEMS[1].upper())
    reworded = re.sub(r"(\w+ ){7}", lambda match: match[0] + "a ", BENCHMARK_ITEMS[2])
    injected = [
        BENCHMARK_ITEMS[0],
        uppercased,
        reworded,
        BENCHMARK_ITEMS[3][30:160],
        BENCHMARK_ITEMS[3][30:90],
        "",
    ]
    texts = [
        f"😀 {prose(n)} {passage} {prose(-n)}" for n, passage in enumerate(injected)
    ]
    texts.append(f"{prose(7, 100_000)} {BENCHMARK_ITEMS[0]}")
    items = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (8, None),
            (9, "the of"),
        ],
    )
    spans_df = Decontaminator(block_chars=block_chars).with_spans(
        documents(spark, texts), items
    )
    spans = {row.doc_id: row.spans for row in spans_df.collect()}
    assert [[s.item_id for s in spans[n]] for n in range(7)] == [
        [0],
        [1],
        [2],
        [3],
        [],
        [],
        [0],
    ]
    for n in (0, 6):
        assert texts[n][spans[n][0].start : spans[n][0].end] == BENCHMARK_ITEMS[0]
    assert spans[1][0].edits == 0 < spans[2][0].edits


def test_preserves_clean_and_edge_case_rows_without_shuffle(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, (None, BENCHMARK_ITEMS[0]), (7_000, BENCHMARK_ITEMS[0])]
        )
    )
    clean_df = Decontaminator().keep_clean(
        docs, benchmark(spark, [(None, BENCHMARK_ITEMS[0])])
    )
    assert clean_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_same_rows(clean_df.select("doc_id", "text"), rows)


def test_handles_empty_inputs(spark):
    docs = documents(spark, BENCHMARK_ITEMS)
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    assert Decontaminator().keep_clean(docs, items.limit(0)).count() == len(
        BENCHMARK_ITEMS
    )
    assert Decontaminator().keep_clean(
        docs, benchmark(spark, [(1, None)])
    ).count() == len(BENCHMARK_ITEMS)
    assert Decontaminator().with_spans(docs.limit(0), items).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_large_benchmark_blocks_materialize_spans_not_documents(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df, label):
        stored_dfs.append(store(df, label))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "store", store_spy)
    rows = make_edge_case_rows()
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0]),
        *[(7_000, " ".join(BENCHMARK_ITEMS))] * 5,
    ]
    docs = with_conflicting_columns(documents(spark, rows + contaminated_rows))
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    clean_df = Decontaminator(block_chars=400).keep_clean(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows)
    assert len(stored_dfs) > 1 and sum(
        spans.count() for spans in stored_dfs
    ) == 1 + len(BENCHMARK_ITEMS)

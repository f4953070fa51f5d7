"""Test text metrics against a reference implementation, and the label model on known accuracies."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrank.llm.columns import text_or_empty_string
from shelfrank.llm.label_model import LabelModel
from shelfrank.llm.quality import LABELING_RULES, QualityFilter, LabelingRule
from shelfrank.llm.text_measures import compute_text_metrics
from shelfrank.storage import create_local_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return clean prose (IDs below 200) followed by deliberately corrupted prose."""
    menus = [" | ".join(w for w in prose(n).split() if len(w) > 4) for n in range(15)]
    spam = [prose(n).replace(" ", "$$$ ") for n in range(15)]
    return documents(spark, [*(prose(n, 20 + n) for n in range(200)), *menus, *spam])


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " ", "#é😀 ", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(300)
    ] + make_edge_case_rows()
    report = QualityFilter().report(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(report.select("doc_id", *COUNT_COLUMNS), expected)
    assert report.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(9).selectExpr("string(id) AS text")
    plan = get_physical_plan(docs.select(compute_text_metrics(text_or_empty_string())))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.65, 0.55])
    y_true = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((30_000, 5)) < accuracies
    has_vote = rng.random((30_000, 5)) < 0.8
    votes = np.where(is_correct, y_true, -y_true) * has_vote
    votes_df = create_local_df(
        spark, zip(y_true[:, 0].tolist(), votes.tolist()), "y int, votes array<int>"
    )
    model = LabelModel.fit(votes_df, col("votes"), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.025)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.025)
    n_correct = votes_df.filter(
        (model.probability(col("votes")) > 0.5) == (col("y") == 1)
    ).count()
    assert n_correct > np.sum((votes.sum(axis=1) >= 0) == (y_true[:, 0] == 1)) + 500


def test_removes_low_quality_documents_and_preserves_prose(mixed):
    docs = with_conflicting_columns(mixed)
    filtered_df = QualityFilter().keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "kept"), [(n, "mine") for n in range(200)]
    )


def test_random_rule_gets_chance_accuracy_and_does_not_affect_filtering(mixed):
    random_rule = LabelingRule("coin", "word_chars % 2 = 0", "true")
    scored_df, model = QualityFilter([*LABELING_RULES, random_rule]).judge(
        mixed, col("doc_id")
    )
    [(good_vote_rate,)] = (
        scored_df.filter("doc_id < 200").selectExpr("avg(word_chars % 2)").collect()
    )
    assert model.accuracy_on_good[-1] == pytest.approx(good_vote_rate, abs=0.01)
    assert scored_df.filter("kept != (doc_id < 200)").isEmpty()


@pytest.mark.parametrize(
    "part, n_kept", [("doc_id < 200", 200), ("doc_id > 199", 0), ("false", 0)]
)
def test_single_class_corpus_is_not_split(mixed, part, n_kept):
    assert QualityFilter().keep_good(mixed.filter(part)).count() == n_kept

"""Tests for sampling, holdout splits and cross-validation folds."""

import math

import pytest

from shelfrank.operators import sampling
from shelfrank.plans import clicks
from tests.support import get_data_folder, collect_sorted_rows


@pytest.fixture
def rows(spark):
    label_expr = "CASE WHEN id % 10 < 2 THEN 1 WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN -1 END"
    return spark.range(50_000).selectExpr(
        "id AS line_no", f"{label_expr} AS label", "'kept' AS other"
    )


def counts(df, column="label"):
    return dict(df.groupBy(column).count().collect())


def approx_count(expected):
    return pytest.approx(expected, abs=5 * math.sqrt(expected) + 1)


def test_stratified_sample_applies_per_label_rates(rows):
    sample_df = sampling.stratified_sample(rows, {0: 0.01, 1: 0.2})
    assert sample_df.columns == rows.columns
    assert counts(sample_df) == {0: approx_count(300), 1: approx_count(2_000)}


def test_sample_depends_on_seed_but_not_on_partitioning(rows):
    rates = {0: 0.01, 1: 0.01}
    sample = collect_sorted_rows(sampling.stratified_sample(rows, rates))
    assert sample == collect_sorted_rows(
        sampling.stratified_sample(rows.repartition(5).checkpoint(), rates)
    )
    assert sample != collect_sorted_rows(
        sampling.stratified_sample(rows, rates, seed=1)
    )


def test_rates_must_be_probabilities(rows):
    with pytest.raises(ValueError, match="rate"):
        sampling.stratified_sample(rows, {1: 1.5})


def test_balanced_sample_has_equal_class_sizes(rows):
    assert counts(sampling.balanced_sample(rows)) == {
        0: approx_count(1_000),
        1: approx_count(1_000),
    }


def test_balancing_handles_rare_or_missing_class(rows):
    assert sampling.compute_balancing_rates(
        rows.where("label = 1 OR line_no < 10")
    ) == {0: 1, 1: 0.1}
    assert sampling.balanced_sample(rows.where("label = 0")).isEmpty()
    assert counts(sampling.balanced_sample(rows.where("label = 1"))) == {
        1: approx_count(1_000)
    }


def test_holdout_is_independent_of_upstream_sampling(rows):
    split_df = sampling.with_holdout(sampling.stratified_sample(rows, {0: 0.1}))
    assert counts(split_df, "split") == {
        "train": approx_count(2_400),
        "test": approx_count(600),
    }


def test_random_folds_are_uniformly_distributed(rows):
    assert counts(sampling.with_random_folds(rows), "fold") == dict.fromkeys(
        range(1, 6), approx_count(10_000)
    )


@pytest.mark.usefixtures("at_any_size")
def test_stratified_folds_differ_by_at_most_one_row(rows):
    folds_df = sampling.with_stratified_folds(
        sampling.filter_labelled(rows.where("line_no < 1033"))
    )
    fold_sizes = folds_df.toPandas().groupby(["label", "fold"]).size().unstack()
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() == 1


def test_click_log_queries_sample_expected_fractions(spark):
    folder = get_data_folder("sf0.1")
    label_counts = counts(clicks.impression_log(spark, folder))
    expected = {
        label: approx_count(label_counts[label] * rate)
        for label, rate in clicks.SAMPLE_RATES.items()
    }
    assert counts(clicks.stratified_sample(spark, folder)) == expected
    assert counts(clicks.balanced_sample(spark, folder)) == dict.fromkeys(
        (0, 1), approx_count(label_counts[1] / 10)
    )
    assert counts(clicks.holdout_split(spark, folder), "split")["test"] == approx_count(
        sum(label_counts.values()) / 5
    )

"""Tests for association rule mining and the market basket jobs."""

import json

import pytest

from shelfrank.jobs.baskets import (
    PER_ORDER_MINING_CONFIG,
    AffinityReport,
    publish_affinities,
)
from shelfrank.recall.rules import (
    FrequentItemsets,
    compute_category_affinities,
    filter_minable_baskets,
    min_support_count,
    get_latest_baskets,
)
from shelfrank.storage import create_local_df
from tests.support import assert_same_rows, read_part_lines

SCHEMA = "create_date string, category_list string"
CATEGORY_LISTS = ["a,b,c", "c,b,a,a", "a,b", "b,c"]
EXPECTED_ITEMSET_COUNTS = {
    "a": 3,
    "b": 4,
    "c": 3,
    "a,b": 3,
    "a,c": 2,
    "b,c": 3,
    "a,b,c": 2,
}


def make_undated_baskets(spark, category_lists):
    return create_local_df(
        spark, [(None, categories) for categories in category_lists], SCHEMA
    )


def test_itemsets_rules_and_affinities_match_hand_computed_values(spark):
    model = FrequentItemsets.mine(
        filter_minable_baskets(
            make_undated_baskets(spark, [*CATEGORY_LISTS, "a", None])
        ),
        min_support=0.5,
    )
    assert (dict(model.itemsets.collect()), model.n_baskets) == (
        EXPECTED_ITEMSET_COUNTS,
        4,
    )
    rules_df = model.rules()
    assert rules_df.count() == 9
    affinities = {
        category + target: score
        for category, target, score in compute_category_affinities(rules_df).collect()
    }
    expected = {
        "ab": 1,
        "cb": 1,
        "ac": 2 / 3,
        "ca": 2 / 3,
        "ba": 17 / 24,
        "bc": 17 / 24,
    }
    assert affinities == pytest.approx(expected)


def test_large_baskets_are_mined_without_enumerating_subsets(spark):
    baskets_df = make_undated_baskets(
        spark, [*CATEGORY_LISTS, ",".join(map(str, range(60)))]
    )
    model = FrequentItemsets.mine(
        filter_minable_baskets(baskets_df, max_categories=100), min_support=0.4
    )
    assert dict(model.itemsets.collect()) == EXPECTED_ITEMSET_COUNTS


def test_min_support_count_avoids_floating_point_error():
    assert 0.07 * 100 > 7
    assert [min_support_count(0.07, n) for n in (0, 100, 101)] == [1, 7, 8]


@pytest.mark.parametrize("limit", [1, 2, 3, 5, 6, 7])
def test_keeps_latest_baskets_up_to_limit(spark, limit):
    newest_first = [
        ("2024-01-03", "x,y"),
        ("2024-01-02 10:00:00", "a,z"),
        ("2024-01-02 10:00:00", "b,c"),
        ("2024-01-02", "a,b"),
        ("2024-02-30", "a,c"),
        (None, "a,d"),
    ]
    baskets_df = filter_minable_baskets(
        create_local_df(spark, reversed(newest_first), SCHEMA)
    )
    latest_df = get_latest_baskets(baskets_df, limit).select(
        "create_date", "category_list"
    )
    assert_same_rows(latest_df, newest_first[:limit])


def test_insufficient_result_does_not_overwrite_published_affinities(spark, tmp_path):
    report = publish_affinities(
        make_undated_baskets(spark, ["a,b", "a"]),
        str(tmp_path),
        PER_ORDER_MINING_CONFIG,
    )
    assert report == AffinityReport(
        n_rows=2, n_baskets=1, n_categories=2, published=True
    )
    assert not publish_affinities(
        make_undated_baskets(spark, ["a", ""]), str(tmp_path), PER_ORDER_MINING_CONFIG
    ).published
    assert [json.loads(line) for line in sorted(read_part_lines(tmp_path))] == [
        {"category": "a", "association": {"b": 1.0}},
        {"category": "b", "association": {"a": 1.0}},
    ]

"""Tests for fitted feature transforms."""

from math import inf, nan

import pytest
from shelfrank.features.vocabulary import Vocabulary
from shelfrank.storage import create_local_df

QUARTILE_VALUES = [0, 0.25, 0.5, 0.75, 1, None]


def make_column_df(spark, values, data_type="double"):
    return create_local_df(spark, enumerate(values), f"line_no bigint, x {data_type}")


def collect_column(df, name="x"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.line_no)]


@pytest.mark.usefixtures("at_any_size")
def test_vocabulary_sorts_integers_numerically_and_strings_by_code_point(spark):
    df = make_column_df(spark, [10, 9, -1, None, 9], "bigint").selectExpr(
        "*", "string(x) AS text"
    )
    vocabulary = Vocabulary.fit_sorted(df, ["x", "text"])
    encoded_df = vocabulary.encode(df)
    assert collect_column(encoded_df, "x_idx") == [2, 1, 0, None, 1]
    assert collect_column(encoded_df, "text_idx") == [1, 2, 0, None, 2]
    assert (vocabulary.offsets, vocabulary.width) == ({"x": 0, "text": 3}, 6)


def test_saved_vocabulary_encodes_new_rows(spark, tmp_path):
    Vocabulary.fit_first_seen(
        make_column_df(spark, ["b", "a", "b"], "string"), ["x"]
    ).save(str(tmp_path))
    vocabulary = Vocabulary.load(spark, str(tmp_path))
    new_df = make_column_df(spark, ["a", "A", "b"], "string")
    assert collect_column(vocabulary.encode(new_df), "x_idx") == [1, None, 0]
    assert collect_column(vocabulary.encode(new_df, how="inner")) == ["a", "b"]


def test_all_null_column_produces_empty_vocabulary(spark):
    df = make_column_df(spark, [None], "string")
    vocabulary = Vocabulary.fit_sorted(df, ["x"])
    assert vocabulary.width == 0
    assert collect_column(vocabulary.encode(df), "x_idx") == [None]

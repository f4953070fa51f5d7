"""Tests for column expressions."""

import math

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col

from shelfrank.functions import sql
from shelfrank.functions.draws import uniform
from shelfrank.functions.numbers import parse_integer, parse_number
from shelfrank.functions.text import cross_features, split_distinct, join_itemset
from shelfrank.functions.vectors import sparse_vector
from shelfrank.storage import create_local_df


def evaluate_expression(spark, expression, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    texts = ["7", "+7", "-007", " 7", "7\n", "7.0", "", "9223372036854775808", None]
    assert (
        evaluate_expression(spark, parse_integer(col("x")), "string", texts)
        == [7, 7, -7] + [None] * 6
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    texts = [
        "4",
        "-.5",
        "5.",
        "1E+2",
        "1e999",
        "Infinity",
        "NaN",
        "1,5",
        "1d",
        "0x10",
        ".",
    ]
    numbers = evaluate_expression(spark, parse_number(col("x")), "string", texts)
    assert numbers == [4, -0.5, 5, 100] + [None] * 7


def test_quoted_sql_literals_and_identifiers_round_trip(spark):
    text, number = "it's a \\ `test`", 0.1 + 0.2
    df = spark.sql(
        f"SELECT {sql.string(text)} AS {sql.name('a`b')}, {sql.double_literal(number)} AS n"
    )
    assert df.first().asDict() == {"a`b": text, "n": number}


def test_itemsets_are_deduplicated_and_sorted_without_trimming(spark):
    csv_values = ["b,a,,b, a", "", None]
    assert evaluate_expression(spark, split_distinct("x"), "string", csv_values) == [
        [" a", "a", "b"],
        [],
        [],
    ]
    assert evaluate_expression(
        spark, join_itemset("x"), "array<string>", [["b", "a"]]
    ) == ["a_b"]


def test_cross_features_uses_placeholder_for_nulls(spark):
    assert evaluate_expression(
        spark, cross_features(["x", "x"]), "string", ["a", None]
    ) == ["a-a", "?-?"]


def test_random_values_are_uniform_and_independent_across_salts(spark):
    random_df = (
        spark.range(100_000)
        .select(uniform("a", 1, "id"), uniform("b", 1, "id"))
        .toDF("a", "b")
    )
    low, high, mean, correlation = random_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.01)


def test_builds_sparse_vectors_from_indices(spark):
    vectors = evaluate_expression(
        spark, sparse_vector(4, "x"), "array<int>", [[0, 3], []]
    )
    assert vectors == [SparseVector(4, {0: 1, 3: 1}), SparseVector(4, {})]

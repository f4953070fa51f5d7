"""Tests for shard assignment, load balancing and skewed groups."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from shelfrank.llm.sharding import Sharder, assign_shards_by_dot_product
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def relative_range(totals):
    return (totals.max() - totals.min()) / totals.mean()


@pytest.fixture(scope="module")
def texts():
    """Return texts with disproportionate byte, word and row counts, plus some duplicate groups."""
    rng = Random(0)
    unique_texts = [
        f"{n} " + ("x" * rng.choice([1, 12]) + " ") * rng.randint(1, 60)
        for n in range(4_000)
    ]
    return unique_texts + unique_texts[:40] * 5


def test_assigns_load_by_dot_product_with_residual_capacity():
    residual = np.array([[1.0, 0.9, 0.1], [1.0, 0.1, 0.9], [0.05, 9.0, 9.0]])
    loads = np.array(
        [[0.1, 0.0, 0.3], [0.1, 0.3, 0.0], [0.01, 0.1, 0.1], [5.0, 0.0, 0.0]]
    )
    assert assign_shards_by_dot_product(loads, residual).tolist() == [1, 0, 2, 0]
    assert residual[1] == pytest.approx([0.9, 0.1, 0.6])


@pytest.mark.usefixtures("at_any_size")
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark, texts):
    assignments = (
        Sharder(4, groups_per_lane=1_000)
        .assign(documents(spark, texts), ["text"])
        .toPandas()
    )
    assert sorted(assignments.doc_id) == list(range(len(texts)))
    assert_contiguous_slots(assignments)
    assert assignments.groupby("text").shard.nunique().max() == 1
    shards = assignments.groupby("shard")
    assert relative_range(shards["size"].sum()) < 0.01
    assert (
        relative_range(shards.n_tokens.sum()) < 0.02
        and relative_range(shards.size()) < 0.02
    )


def test_assignment_is_independent_of_input_partitioning(spark, texts):
    docs = documents(spark, texts)
    sharder = Sharder(4, groups_per_lane=1_000)
    assert collect_sorted_rows(sharder.assign(docs)) == collect_sorted_rows(
        sharder.assign(docs.repartition(5))
    )


@pytest.mark.usefixtures("as_if_large")
def test_splits_oversized_group_of_identical_rows(spark, texts):
    rows = [*enumerate(texts), *[(-1, prose(0, 40))] * 2_000]
    assignments = Sharder(8).assign(documents(spark, rows)).toPandas()
    assert len(assignments) == len(rows)
    assert_contiguous_slots(assignments)
    assert relative_range(assignments.groupby("shard")["size"].sum()) < 0.02


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = make_edge_case_rows()
    assignments = Sharder().assign(with_conflicting_columns(documents(spark, rows)))
    expected_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert sorted(
        collect_sorted_rows(assignments.select("doc_id", "size")), key=repr
    ) == sorted(expected_sizes, key=repr)
    assert_contiguous_slots(assignments.toPandas())
    assert Sharder().assign(documents(spark, [])).isEmpty()


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs = documents(spark, [prose(n) for n in range(30)]).withColumn(
        "Shard", lit("mine")
    )
    Sharder(3).write(docs, str(tmp_path / "shards"), tokens=length("text"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs.select("doc_id", "text"))
    assert collect_sorted_rows(written_df.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]

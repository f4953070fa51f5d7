"""Tests for the checkpoint directory, table size estimates and concurrent actions."""

from types import SimpleNamespace

import pytest

from shelfrank.session import (
    BROADCAST_BYTES_CONF,
    get_fit_partitions,
    run_concurrently,
    session_settings,
)
from shelfrank.storage import (
    materialize,
    read_json_document,
    new_scratch_path,
    get_checkpoint_dir,
    write_json_document,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "x") for _ in range(2)}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_size_estimate_includes_strings_and_arrays(spark):
    table = materialize(
        spark.range(10).selectExpr("repeat('x', 1000) AS a", "sequence(1, 500) AS b")
    )
    assert table.n_rows == 10
    assert 50_000 < table.n_bytes < 51_000
    assert table.fits_broadcast
    with session_settings(spark, {BROADCAST_BYTES_CONF: "50000"}):
        assert not table.fits_broadcast


@pytest.mark.parametrize(
    "value",
    ["binary(x)", "array(binary(x))", "array(array(x), NULL)", "map(1, struct(x))"],
)
def test_size_estimate_includes_binary_and_nested_values(spark, value):
    table = materialize(
        spark.range(10).selectExpr("repeat('x', 1000) AS x").selectExpr(value)
    )
    assert 10_000 < table.n_bytes < 11_000


def test_write_json_document_overwrites_existing_document(spark, tmp_path):
    for document in ({"old": 1}, {"名": [0.1, None], "text": "two\nlines"}):
        write_json_document(spark, document, str(tmp_path / "document"))
        assert read_json_document(spark, str(tmp_path / "document")) == document


def test_partition_count_scales_with_data_within_size_limits():
    assert [get_fit_partitions(size, 10, 100) for size in (0, 10, 30, 400, 2_400)] == [
        1,
        1,
        3,
        8,
        24,
    ]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])

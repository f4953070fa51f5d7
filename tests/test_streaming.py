"""Tests for streaming jobs across restarts and batch replays. All test data is synthetic."""

import math
from datetime import date
from itertools import count

import numpy as np
import pytest

from shelfrank.cli import main
from shelfrank.session import session_settings
from shelfrank.storage import create_local_df
from shelfrank.streaming import baskets, clicks, ratings
from shelfrank.streaming.tables import UpsertTable
from tests.awkward_tables import make_shard_line
from tests.support import LOG_SCHEMA, assert_same_rows, collect_sorted_rows


class StreamRunner:
    """Runs a streaming subcommand on a source directory that the test adds files to."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.names = count()
        self.table = str(base_dir / "table")
        (base_dir / "arrivals").mkdir()

    def deliver_rows(self, rows, schema):
        df = create_local_df(self.spark, rows, schema).coalesce(1)
        df.write.parquet(str(self.folder / "arrivals"), mode="append")

    def deliver_lines(self, *lines):
        (self.folder / "arrivals" / f"shard-{next(self.names)}.txt").write_text(
            "\n".join(lines)
        )

    def catch_up(self, command, *options):
        path_args = (
            f"--{name}={self.folder / name}"
            for name in ("arrivals", "table", "progress")
        )
        main([command, *path_args, *options])

    def lose_last_commit(self):
        """Delete the last commit file to simulate a crash between a batch's write and commit."""
        last_commit = max((self.folder / "progress" / "commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def stream(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamRunner(spark, tmp_path)


def test_ingest_stores_each_valid_line_once(spark, stream, tmp_path):
    command = ("stream-ingest", f"--quarantine={tmp_path / 'bad'}")
    stream.deliver_lines(
        "log_date|pid|header",
        make_shard_line(pid="1"),
        make_shard_line(pid="1"),
        "cut|short",
    )
    stream.catch_up(*command)
    stream.lose_last_commit()
    stream.deliver_lines(
        make_shard_line(pid="1"),
        make_shard_line(pid="2", log_date="", label="1", cnt="2.5"),
    )
    stream.catch_up(*command)
    stored_df = (
        clicks.impression_table(stream.table)
        .read(spark)
        .select("pid", "log_date", "log_day", "cnt")
    )
    assert collect_sorted_rows(stored_df) == [
        (1, "2024-03-05", date(2024, 3, 5), 0.0),
        (2, "", None, 2.5),
    ]
    assert (tmp_path / "table" / "log_day=2024-03-05").is_dir()
    quarantined_df = clicks.quarantine_table(str(tmp_path / "bad")).read(spark)
    assert collect_sorted_rows(quarantined_df) == [
        ("shard-0.txt", "field_count", "cut|short")
    ]


def ingest_rows(spark, stream, lines):
    """Ingest the lines as one batch and return the impression and quarantine DataFrames."""
    schema = "file_name string, line string"
    stream.deliver_rows([("shard", line) for line in lines], schema)
    source_df = spark.readStream.schema(schema).parquet(f"{stream.folder}/arrivals")
    tables = clicks.impression_table(stream.table), clicks.quarantine_table(
        f"{stream.folder}/bad"
    )
    query = clicks.ingest_shards(source_df, *tables, f"{stream.folder}/progress")
    query.awaitTermination()
    assert sum(batch["numInputRows"] for batch in query.recentProgress) == len(lines)
    return [table.read(spark) for table in tables]


def test_ingest_caches_raw_line_only_for_rejected_rows(spark, stream, monkeypatch):
    df_class, cached_rows = type(spark.range(0)), []
    original_unpersist = df_class.unpersist

    def spy_unpersist(df):
        cached_rows.extend(collect_sorted_rows(df.select("verdict", "line")))
        return original_unpersist(df)

    monkeypatch.setattr(df_class, "unpersist", spy_unpersist)
    ingest_rows(spark, stream, [make_shard_line(pid="1"), "cut|short"])
    assert cached_rows == [("field_count", "cut|short"), ("ok", None)]


def test_ingest_quarantines_null_empty_and_malformed_lines_once(spark, stream):
    bad_label = make_shard_line(label="2")
    stored_df, quarantined_df = ingest_rows(
        spark, stream, [None, "", bad_label, make_shard_line(pid="1")] * 2
    )
    assert collect_sorted_rows(stored_df.select("pid")) == [(1,)]
    expected = [("bad_label", bad_label), ("bad_pid", None), ("field_count", "")]
    assert collect_sorted_rows(quarantined_df.select("reason", "line")) == expected


def test_late_impression_updates_rolling_weekly_counters(spark, stream):
    schema = "pid bigint, log_date date, label int"
    days = {n: date(2024, 3, n) for n in (1, 7, 8)}
    stream.deliver_rows(
        [(1, days[7], 0), (1, days[8], 1), (1, None, 1), (1, days[8], -1)], schema
    )
    stream.catch_up("stream-counters")
    stream.lose_last_commit()
    stream.deliver_rows([(1, days[1], 1)] * 3, schema)
    stream.catch_up("stream-counters")
    expected = [
        (1, days[1], 3, 3, 3, 3, 1.0),
        (1, days[7], 1, 0, 4, 3, 0.75),
        (1, days[8], 1, 1, 2, 1, 0.5),
    ]
    assert (
        collect_sorted_rows(clicks.counter_table(stream.table).read(spark)) == expected
    )


def test_counter_state_is_one_entry_per_product_day_in_rocksdb(spark, stream, tmp_path):
    schema = "pid bigint, log_date date, label int"
    stream.deliver_rows(
        [(n % 3, date(2024, 3, 1 + n % 2), 0) for n in range(60)], schema
    )
    source_df = spark.readStream.schema(schema).parquet(str(tmp_path / "arrivals"))
    query = clicks.update_product_counters(
        source_df, clicks.counter_table(stream.table), str(tmp_path / "p")
    )
    query.awaitTermination()
    [state] = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 6
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert list((tmp_path / "p" / "state").rglob("*.changelog"))


def test_late_rating_does_not_overwrite_newer_rating(spark, stream):
    stream.deliver_rows([(1, 1, 1, 4.0, 20), (2, 1, 2, 3.0, 20)], LOG_SCHEMA)
    stream.catch_up("stream-ratings")
    stream.lose_last_commit()
    stream.deliver_rows(
        [(3, 1, 1, 1.0, 10), (4, 1, 1, None, 30), (5, 1, 2, 5.0, 20)], LOG_SCHEMA
    )
    stream.catch_up("stream-ratings")
    stored_df = ratings.rating_table(stream.table).read(spark)
    assert collect_sorted_rows(stored_df) == [(1, 1, 4.0, 20, 1), (1, 2, 5.0, 20, 5)]


def test_pair_rules_use_latest_counts(spark, stream):
    schema = "create_date string, category_list string"
    stream.deliver_rows([(None, "a,b"), (None, "a"), (None, None)], schema)
    stream.catch_up("stream-pairs")
    stream.lose_last_commit()
    stream.deliver_rows([(None, "c,a,a")] * 3, schema)
    stream.catch_up("stream-pairs")
    counts_df = baskets.pair_count_table(stream.table).read(spark)
    frequent_rules = [("a", "c", 3, 0.75), ("c", "a", 3, 1.0)]
    assert_same_rows(
        baskets.derive_pair_rules(counts_df), [*frequent_rules, ("b", "a", 1, 1.0)]
    )
    assert_same_rows(
        baskets.derive_pair_rules(counts_df, min_support=0.5), frequent_rules
    )


def test_read_skips_batches_covered_by_snapshot(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), "key int, value int", keys=["key"], snapshot_every=2
    )
    for batch_id, rows in [
        (0, [(1, 1), (2, 1)]),
        (1, [(1, 2)]),
        (1, [(1, 2)]),
        (2, [(2, 3), (3, 3)]),
    ]:
        table.write(create_local_df(spark, rows, table.schema), batch_id)
    for superseded_file in (tmp_path / "changes" / "batch=0").glob("part-*"):
        superseded_file.write_text("unreadable on purpose")
    assert collect_sorted_rows(table.read(spark)) == [(1, 2), (2, 3), (3, 3)]

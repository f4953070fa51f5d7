"""Tests for how often the two-stage job checkpoints its candidates, which outnumber input rows."""

from shelfrank.jobs import two_stage
from shelfrank.operators.windows import with_rank
from shelfrank.storage import checkpoint
from tests.support import assert_same_rows


def test_predictions_are_checkpointed_once(spark, tmp_path, monkeypatch):
    checkpointed_columns = []

    def spy_checkpoint(df):
        checkpointed_columns.append(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(two_stage, "checkpoint", spy_checkpoint)
    id_exprs = (
        "id AS line_no",
        "id DIV 12 AS user_id",
        "pmod(xxhash64(id), 30) AS item_id",
    )
    log_df = spark.range(240).selectExpr(
        *id_exprs, "1D + id % 5 AS rating", "id AS epoch_s"
    )
    assert not two_stage.recall_and_rank(log_df, str(tmp_path / "best")).isEmpty()
    assert sum("prediction" in columns for columns in checkpointed_columns) == 1


def test_with_rank_can_detect_hot_keys_from_source_table(spark, at_any_size):
    source_df = spark.range(12).selectExpr("id DIV 10 AS key", "id")
    ranked_df = with_rank(
        source_df.selectExpr("*", "-id AS value"), ["key"], ["value"], keys_of=source_df
    )
    expected = [(n, 10 - n, 10) for n in range(10)] + [(10, 2, 2), (11, 1, 2)]
    assert_same_rows(ranked_df.select("id", "rank", "group_size"), expected)

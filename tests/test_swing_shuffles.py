"""Tests that user pairs are generated and aggregated in the same task, without a shuffle."""

import pytest

from shelfrank.recall.swing import Swing


def max_shuffled_rows(df):
    def max_records_written(node):
        name = node.nodeName()
        metric = node.metrics().get("shuffleRecordsWritten")
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return max_records_written(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        child_counts = (
            max_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    return max_records_written(df._jdf.queryExecution().executedPlan())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "method, n_rows",
    [("user_overlap", 100 * 99 // 2), ("similarity", 6 * 5), ("neighbours", 30)],
)
def test_shuffled_rows_do_not_exceed_input_rows(spark, method, n_rows):
    log_df = spark.range(600).selectExpr("id DIV 6 AS user_id", "id % 6 AS item_id")
    result_df = getattr(Swing(), method)(log_df)
    assert len(result_df.collect()) == n_rows
    assert 0 < max_shuffled_rows(result_df) <= 600

"""Tests that item IDs are downcast to 32 bits for the shuffle if all fit, then restored."""

import pytest

from shelfrank.recall import swing
from shelfrank.recall.swing import Swing
from tests.support import assert_same_rows
from tests.test_swing import make_log_df, reference_swing_scores
from tests.test_swing_traffic import PairCandidatesCaptured


@pytest.mark.parametrize(
    "item, kind",
    [
        (2**31 - 1, "int"),
        (-(2**31), "int"),
        (2**31, "bigint"),
        (-(2**31) - 1, "bigint"),
    ],
)
def test_item_arrays_are_downcast_only_if_all_ids_fit(spark, monkeypatch, item, kind):
    def capture_candidates(candidates):
        raise PairCandidatesCaptured(*candidates)

    monkeypatch.setattr(swing, "_shared_items", capture_candidates)
    with pytest.raises(PairCandidatesCaptured) as exc_info:
        Swing().similarity(make_log_df(spark, [[1, item], [1, item]]))
    [candidates] = exc_info.value.args
    assert dict(candidates.rows.dtypes)["items"] == f"array<{kind}>"


@pytest.mark.parametrize(
    "popular, other", [(7, 2**31 - 1), (2**32 + 1, 7), (7, 2**32 + 1)]
)
def test_scores_and_schema_are_independent_of_id_range(spark, popular, other):
    item_sets = [
        [popular, other, 1, 2],
        [popular, other, 1],
        [popular, 1, 2],
        [popular, other, 2],
    ]
    scores_df = Swing(max_paired_users=3).similarity(make_log_df(spark, item_sets))
    assert [dtype for _, dtype in scores_df.dtypes] == ["bigint", "bigint", "double"]
    assert_same_rows(scores_df, reference_swing_scores(item_sets))

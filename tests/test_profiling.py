"""Tests for column profiling."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from shelfrank.plans import clicks
from shelfrank.storage import create_local_df
from tests.support import get_data_folder


@pytest.fixture(scope="module")
def impressions():
    log_pdf = pd.read_parquet(f"{get_data_folder('sf0.1')}/impression_log.parquet")
    return log_pdf.replace([inf, -inf], nan)


@pytest.fixture
def sparse(spark):
    rows = [(None, 5.0, 0.1), (nan, inf, 0.1), (-inf, None, 0.1)]
    return create_local_df(spark, rows, "none double, one double, constant double")


def test_approximate_cardinalities_are_within_five_percent(spark, impressions):
    rows = clicks.approximate_cardinalities(spark, get_data_folder("sf0.1")).collect()
    assert len(rows) == 111
    for column, n_values, n_distinct in rows:
        assert n_values == impressions[column].count()
        assert n_distinct == pytest.approx(
            impressions[column].nunique(), rel=0.05, abs=2
        )

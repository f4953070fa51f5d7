"""Tests for limiting the volume of model weights shuffled between shards."""

from pathlib import Path
from time import sleep

import numpy as np
import pytest
from pyspark.sql.functions import col
from shelfrank.storage import checkpoint_and_release


def test_checkpoint_and_release_removes_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    aggregated_df = spark.range(1_000).groupBy(col("id") % 7).count()
    checkpointed_df = checkpoint_and_release(aggregated_df)
    for _ in range(100):
        if list_shuffle_files() - initial_files:
            sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert checkpointed_df.count() == 7

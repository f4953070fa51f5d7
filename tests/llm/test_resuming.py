"""Tests for resuming the corpus pipeline, using fake stages."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents


class FakeStages:
    """Three stages that each drop the smallest ID, record their runs, and can be set to fail."""

    def __init__(self):
        self.ran, self.failing = [], None

    def __iter__(self):
        return ((name, self._stage(name, index)) for index, name in enumerate("abc"))

    def _stage(self, name, index):
        def stage(spark, docs, sf_dir):
            self.ran.append(name)
            fault_expr = (
                "raise_error('interrupted') IS NULL" if name == self.failing else "true"
            )
            return docs.filter(f"doc_id > {index} AND {fault_expr}")

        return stage


@pytest.fixture
def stages(spark, tmp_path, monkeypatch):
    documents(spark, list("vwxyz")).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", FakeStages())
    return corpus_pipeline.STAGES


def read_kept_ids(spark, folder):
    output_df = corpus_pipeline.resume(spark, str(folder), str(folder / "work"))
    return sorted(row.doc_id for row in output_df.collect())


def test_resumes_from_stage_that_failed_during_write(spark, stages, tmp_path):
    stages.failing = "b"
    with pytest.raises(Exception, match="interrupted"):
        read_kept_ids(spark, tmp_path)
    stages.failing = None
    assert read_kept_ids(spark, tmp_path) == read_kept_ids(spark, tmp_path) == [3, 4]
    assert stages.ran == list("abbc")


def test_rerunning_stage_reruns_downstream_stages(spark, stages, tmp_path):
    read_kept_ids(spark, tmp_path)
    [success_marker] = tmp_path.glob("work/b/*/_SUCCESS")
    success_marker.unlink()
    assert read_kept_ids(spark, tmp_path) == [3, 4] and stages.ran == list("abcbc")

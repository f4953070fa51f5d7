"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
The four filter stages preserve their input schema, regardless of column names. IDs may be
null or duplicated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.packing import SequencePacker
from shelfrank.llm.quality import QualityFilter
from shelfrank.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILENAME
from shelfrank.llm.simhash import SimHash
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.tokenizing import resolve_tokenizer_path
from shelfrank.session import build_session
from shelfrank.storage import list_completed_outputs, new_scratch_path

logger = logging.getLogger("corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or lack a confident match to a known language."""
    return LanguageIdentifier().fit(docs).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive, or voted low quality by the rules."""
    return QualityFilter().keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the lowest ID in each group."""
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``; keep null texts."""
    return Decontaminator().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its position in a 2048-token sequence."""
    return SequencePacker(
        resolve_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    ).pack(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing results to shared scratch storage."""
    return resume(spark, sf_dir, new_scratch_path(spark, "corpus"))


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like :func:`run`, but reuse stage outputs in ``work`` from earlier runs on the same input.

    Each attempt writes to a new directory, ``<work>/<stage>/<start time>``, so nothing is deleted.
    An output is reused only if it is complete and newer than the previous stage's output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    upstream_attempt_id = ""
    for name, stage in STAGES:
        attempt_id = max(list_completed_outputs(spark, f"{work}/{name}"), default="")
        if attempt_id <= upstream_attempt_id:
            attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}/{attempt_id}")
        docs = spark.read.parquet(f"{work}/{name}/{attempt_id}")
        upstream_attempt_id = attempt_id
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s/%s holds %d rows", name, attempt_id, docs.count())
    return docs


def main() -> None:
    """Run the pipeline from the command line and log the row count after each stage."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    parser.add_argument(
        "--work", help="a folder for the stages; name it again to resume a run"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    packed_df = (
        resume(spark, args.data, args.work) if args.work else run(spark, args.data)
    )
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()

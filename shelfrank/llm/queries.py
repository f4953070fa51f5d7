"""Queries that apply each corpus operator, with production settings, to a full corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, lit, lower, lpad

from shelfrank.llm.columns import text_or_empty_string
from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.html.extraction import MainTextExtractor
from shelfrank.llm.language import LanguageIdentifier
from shelfrank.llm.licenses import LicenseScanner
from shelfrank.llm.packing import SequencePacker
from shelfrank.llm.quality import QualityFilter
from shelfrank.llm.sharding import Sharder
from shelfrank.llm.simhash import SimHash
from shelfrank.llm.tables import read_corpus_table
from shelfrank.llm.token_counts import LengthHistogram
from shelfrank.llm.tokenizing import resolve_tokenizer_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, and report its size and text checksum.

    ``law`` identifies the balancing guarantee: near-equal bytes. Shards are not keyed by id, so
    ``grown_shard`` (the shard a row would move to if one were added) is always null.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checksum = crc32(text_or_empty_string().cast("binary")).alias("text_crc32")
    return (
        Sharder(n_shards=16)
        .assign(docs, carry=[checksum])
        .withColumns({"law": lit("bytes"), "grown_shard": lit(None).cast("int")})
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
            "n_tokens",
        )
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate component."""
    components = SimHash().components(read_corpus_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with the matched item count and spans as JSON."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with_spans = Decontaminator().with_spans(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return with_spans.selectExpr(
        "doc_id",
        "size(spans) > 0 AS contaminated",
        "bigint(size(array_distinct(spans.item_id))) AS n_items",
        "array_min(spans.edits) AS least_edits",
        "to_json(spans) AS spans",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main text metrics, its quality score and whether it is kept."""
    report = QualityFilter().report(read_corpus_table(spark, sf_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return (
        MainTextExtractor()
        .fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with quantiles and the tokens kept at each context limit."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return LengthHistogram.of(docs, resolve_tokenizer_path(TOKENIZER_FILENAME)).table()


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes."""
    return LicenseScanner().report(read_corpus_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in 2048-token sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    packer = SequencePacker(
        resolve_tokenizer_path(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID
    )
    chunk_checksums = packer.cut(docs).selectExpr(
        "doc_id", "salt", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packer.place(chunk_checksums, docs.count())


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 4 <=> 2"))
    model = LanguageIdentifier().fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")

"""Command-line jobs for the corpus operators. Each reads Parquet and writes to a new directory."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.cli.common import SubParsers, add_command
from shelfrank.llm.decontamination import Decontaminator
from shelfrank.llm.html.extraction import ExtractionModel, MainTextExtractor
from shelfrank.llm.language import MIN_SCORE, LanguageIdentifier, LanguageModel
from shelfrank.llm.licenses import LicenseScanner
from shelfrank.llm.packing import SequencePacker
from shelfrank.llm.qgram_index import MatchRule
from shelfrank.llm.quality import QualityFilter
from shelfrank.llm.sharding import Sharder
from shelfrank.llm.simhash import SimHash
from shelfrank.llm.token_counts import LengthHistogram
from shelfrank.llm.tokenizing import token_count
from shelfrank.llm.tool_calls import ToolCallFormatter, conversations_to_json
from shelfrank.session import build_session

_DOCUMENTS_ARG = {"documents": "Parquet with doc_id and text"}
_PAGES_ARG = {"pages": "Parquet with page_id and html"}
_OUTPUT_ARG = {"output": "a new folder for the result"}
_MODEL_ARG = {"model": "the folder of the fitted model"}
_TOKENIZER_ARG = {"tokenizer": "a JSON file of the tokenizers library"}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = ArgumentParser(
        "shelfrank.llm", description="Jobs that prepare text corpora on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for register in (
        _register_model_commands,
        _register_filter_commands,
        _register_output_commands,
    ):
        register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.run(build_session("shelfrank.llm", args.master), args)


def _register_model_commands(commands: SubParsers) -> None:
    parser = add_command(
        commands, "fit-extractor", fit_extractor, **_PAGES_ARG, **_MODEL_ARG
    )
    _add_option(
        parser,
        "--sample-size",
        MainTextExtractor.sample_size,
        "the most pages to learn from",
    )
    add_command(
        commands,
        "extract-text",
        extract_text,
        **_PAGES_ARG,
        **_MODEL_ARG,
        **_OUTPUT_ARG,
    )

    parser = add_command(
        commands, "fit-languages", fit_languages, **_DOCUMENTS_ARG, **_MODEL_ARG
    )
    _add_option(
        parser,
        "--sample-size",
        LanguageIdentifier.sample_size,
        "the most texts to learn from",
    )
    parser = add_command(
        commands,
        "keep-languages",
        keep_languages,
        **_DOCUMENTS_ARG,
        **_MODEL_ARG,
        **_OUTPUT_ARG,
    )
    _add_option(
        parser, "--min-score", MIN_SCORE, "the least probability of a text's language"
    )
    parser.add_argument(
        "--languages", nargs="+", help="those to keep, if not all learned ones"
    )


def _register_filter_commands(commands: SubParsers) -> None:
    parser = add_command(
        commands, "keep-good", keep_good, **_DOCUMENTS_ARG, **_OUTPUT_ARG
    )
    _add_option(
        parser,
        "--threshold",
        QualityFilter.threshold,
        "the least probability of being good",
    )

    parser = add_command(
        commands, "deduplicate", deduplicate, **_DOCUMENTS_ARG, **_OUTPUT_ARG
    )
    _add_option(
        parser, "--shingle-words", SimHash.shingle_words, "the words of a shingle"
    )
    _add_option(
        parser,
        "--max-distance",
        SimHash.max_distance,
        "the most bits in which copies differ",
    )

    benchmark_help = "Parquet with item_id and text"
    parser = add_command(
        commands,
        "decontaminate",
        decontaminate,
        **_DOCUMENTS_ARG,
        benchmark=benchmark_help,
        **_OUTPUT_ARG,
    )
    _add_option(
        parser,
        "--window",
        MatchRule.window,
        "the characters of a passage that must occur",
    )
    _add_option(
        parser, "--error-rate", MatchRule.error_rate, "the edits allowed per character"
    )
    _add_option(parser, "--q", MatchRule.q, "the length of the filter's q-grams")


def _register_output_commands(commands: SubParsers) -> None:
    parser = add_command(
        commands, "scan-licenses", scan_licenses, **_DOCUMENTS_ARG, **_OUTPUT_ARG
    )
    _add_option(
        parser,
        "--threshold",
        LicenseScanner.threshold,
        "the least containment of a template",
    )
    add_command(
        commands,
        "count-tokens",
        count_tokens,
        **_DOCUMENTS_ARG,
        **_TOKENIZER_ARG,
        **_OUTPUT_ARG,
    )

    parser = add_command(
        commands, "pack", pack, **_DOCUMENTS_ARG, **_TOKENIZER_ARG, **_OUTPUT_ARG
    )
    parser.add_argument(
        "--end-id", type=int, required=True, help="the id after each document"
    )
    _add_option(parser, "--pad-id", 0, "the id that fills up a sequence")
    _add_option(parser, "--window", SequencePacker.window, "the ids of a sequence")

    parser = add_command(commands, "shard", shard, **_DOCUMENTS_ARG, **_OUTPUT_ARG)
    _add_option(parser, "--shards", Sharder.n_shards, "the number of shards")
    parser.add_argument(
        "--tokenizer", metavar="PATH", help="balance its ids instead of words"
    )

    log_help = "Parquet with conv_id, turn, role and text"
    tools_help = "a JSON file with the schema of each tool's arguments, by name"
    add_command(
        commands,
        "format-chats",
        format_chats,
        log=log_help,
        tools=tools_help,
        **_OUTPUT_ARG,
    )


def _add_option(
    parser: ArgumentParser, flag: str, default: float, description: str
) -> None:
    parser.add_argument(flag, type=type(default), default=default, help=description)


def fit_extractor(spark: SparkSession, args: Namespace) -> None:
    """Train the model that separates a page's main content from boilerplate."""
    extractor = MainTextExtractor(args.sample_size)
    extractor.fit(spark.read.parquet(args.pages)).save(spark, args.model)


def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Convert pages to documents: extract the main text from html and rename page_id to doc_id."""
    extracted_df = ExtractionModel.load(spark, args.model).extract(
        spark.read.parquet(args.pages)
    )
    docs_df = extracted_df.drop("html", "doc_id").withColumnRenamed("page_id", "doc_id")
    docs_df.write.parquet(args.output)


def fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identifier on the documents that have a lang label."""
    identifier = LanguageIdentifier(args.sample_size)
    identifier.fit(spark.read.parquet(args.documents)).save(spark, args.model)


def keep_languages(spark: SparkSession, args: Namespace) -> None:
    """Filter documents by predicted language and minimum confidence score."""
    model = LanguageModel.load(spark, args.model)
    docs_df = spark.read.parquet(args.documents)
    if unknown := set(args.languages or ()) - set(model.languages):
        raise ValueError(
            f"the model knows {model.languages}, but not {sorted(unknown)}"
        )
    model.keep_identified(docs_df, args.min_score, args.languages).write.parquet(
        args.output
    )


def keep_good(spark: SparkSession, args: Namespace) -> None:
    """Filter documents by a quality score computed from accuracy-weighted rules."""
    quality_filter = QualityFilter(threshold=args.threshold)
    quality_filter.keep_good(spark.read.parquet(args.documents)).write.parquet(
        args.output
    )


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove exact and near-duplicate documents, keeping one per cluster."""
    simhash = SimHash(args.shingle_words, args.max_distance)
    simhash.deduplicate(spark.read.parquet(args.documents)).write.parquet(args.output)


def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Remove documents that contain a benchmark passage."""
    rule = MatchRule(window=args.window, error_rate=args.error_rate, q=args.q)
    docs_df = spark.read.parquet(args.documents)
    benchmark_df = spark.read.parquet(args.benchmark)
    Decontaminator(rule).keep_clean(docs_df, benchmark_df).write.parquet(args.output)


def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Report the licenses that each document mentions or quotes."""
    scanner = LicenseScanner(threshold=args.threshold)
    scanner.report(spark.read.parquet(args.documents)).write.parquet(args.output)


def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write a histogram of token counts, with quantiles and retention at each context limit."""
    histogram = LengthHistogram.of(spark.read.parquet(args.documents), args.tokenizer)
    histogram.table().write.parquet(args.output)


def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and pack them into padded training sequences."""
    packer = SequencePacker(args.tokenizer, args.end_id, args.window)
    packed_df = packer.pack(spark.read.parquet(args.documents))
    packer.sequences(packed_df, args.pad_id).write.parquet(args.output)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shards balanced by byte, token and row count."""
    n_tokens = token_count(spark, args.tokenizer) if args.tokenizer else None
    Sharder(args.shards).write(
        spark.read.parquet(args.documents), args.output, n_tokens
    )


def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Write conversations as canonical JSON, with tool calls linked, ordered and validated."""
    [(tools_json,)] = spark.read.text(args.tools, wholetext=True).collect()
    messages_df = ToolCallFormatter(json.loads(tools_json)).messages(
        spark.read.parquet(args.log)
    )
    conversations_to_json(messages_df).write.parquet(args.output)

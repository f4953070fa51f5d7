"""Tests for the corpus CLI jobs. All texts and chat turns are synthetic."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from shelfrank.llm.cli import build_parser
from shelfrank.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import prose

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")
LEAKED_TEXT = prose(999, 40)


@pytest.fixture
def job(spark, tmp_path):
    """Return a command runner that expands @name to tmp_path/name and reads back the last path."""

    def run(command):
        argv = [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
        args = build_parser().parse_args(argv)
        args.run(spark, args)
        return pd.read_parquet(argv[-1])

    return run


@pytest.fixture
def docs(tmp_path):
    """Write 30 clean English and 10 German texts, then spam, a duplicate and a contaminated text."""
    texts = [prose(n, 90, "en" if n < 30 else "de") for n in range(40)]
    texts += [
        "the thing " * 90,
        texts[0],
        f"{prose(42)} {LEAKED_TEXT} All rights reserved.",
    ]
    docs_pdf = pd.DataFrame({"doc_id": range(43), "text": texts, "lang": "en"})
    docs_pdf.loc[30:39, "lang"] = "de"
    docs_pdf.to_parquet(tmp_path / "docs")
    return docs_pdf


def test_chained_filters_run_on_unlabeled_documents(job, docs, tmp_path):
    docs.drop(columns="lang").to_parquet(tmp_path / "crawl")
    pd.DataFrame({"item_id": [0], "text": [LEAKED_TEXT]}).to_parquet(tmp_path / "items")
    job("fit-languages --documents @docs --model @model")
    commands = [
        "keep-languages --documents @crawl --model @model --languages en --output @a",
        "keep-good --documents @a --output @b",
        "deduplicate --documents @b --output @c",
        "decontaminate --documents @c --benchmark @items --output @d",
    ]
    for command, remaining_bad_ids in zip(
        commands, ([40, 41, 42], [41, 42], [42], []), strict=True
    ):
        assert sorted(job(command).doc_id) == [*range(30), *remaining_bad_ids]
    with pytest.raises(ValueError, match=r"but not \['eng'\]"):
        job(
            "keep-languages --documents @crawl --model @model --languages eng --output @e"
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(commands[-1])


def test_token_totals_match_across_sequences_shards_and_histogram(job, docs):
    input_args = f"--documents @docs --tokenizer {TOKENIZER}"
    [total_tokens] = set(
        job(f"count-tokens {input_args} --output @counts").total_tokens
    )
    sequences = job(f"pack {input_args} --end-id 1 --window 512 --output @sequences")
    assert sequences.n_tokens.sum() == total_tokens + len(docs)
    assert {len(np.frombuffer(ids, "<u4")) for ids in sequences.ids} == {512}
    shards = job(f"shard {input_args} --shards 3 --output @shards")
    assert shards.n_tokens.sum() == total_tokens and shards.shard.nunique() == 3


@pytest.mark.usefixtures("docs")
def test_scan_licenses_reports_labels(job):
    report = job("scan-licenses --documents @docs --output @report").query(
        "labels != ''"
    )
    assert report[["doc_id", "labels"]].values.tolist() == [[42, "reserved"]]


def test_extract_text_converts_pages_to_documents(job, tmp_path):
    articles = [prose(n, 8 + n) for n in range(20)]
    html = [
        f"<nav><a href=/>Home</a></nav><article><p>{text}</article>"
        for text in articles
    ]
    pd.DataFrame({"page_id": range(20), "html": html}).to_parquet(tmp_path / "pages")
    job("fit-extractor --pages @pages --model @model")
    docs = job("extract-text --pages @pages --model @model --output @docs")
    assert docs.columns.tolist() == ["doc_id", "text", "n_chars"]
    assert docs.sort_values("doc_id").text.tolist() == articles


def test_format_chats_validates_against_tool_schema_file(job, tmp_path):
    (tmp_path / "tools.json").write_text(
        json.dumps({"add": {"required": ["x"]}}, indent=2)
    )
    rows = []
    for conv_id, arguments in enumerate([{"x": 1}, {}]):
        call = json.dumps({"id": "a", "name": "add", "arguments": arguments})
        rows.append((conv_id, 0, "assistant", f"<tool_call>{call}</tool_call>"))
        rows.append(
            (conv_id, 1, "tool", json.dumps({"tool_call_id": "a", "content": 1}))
        )
    pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"]).to_parquet(
        tmp_path / "log"
    )
    chats = job("format-chats --log @log --tools @tools.json --output @chats")
    assert chats.sort_values("conv_id").is_valid.tolist() == [True, False]

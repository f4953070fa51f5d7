"""Test the set-similarity join against a brute-force comparison of all block-template pairs."""

import re
from random import Random

import pytest

from shelfrank.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = Random(0)
    vocabulary = [f"w{n}" for n in range(30)]

    def sample_words(max_words):
        return rng.choices(
            vocabulary, [1 / (n + 2) for n in range(30)], k=rng.randint(1, max_words)
        )

    templates = [sample_words(14) for _ in range(25)]
    texts = [[sample_words(40) for _ in range(3)] for _ in range(60)]
    expected = [
        (doc_id, block_idx, t, f"t{t % 5}", containment)
        for doc_id, blocks in enumerate(texts)
        for block_idx, block in enumerate(blocks)
        for t, template in enumerate(map(set, templates))
        if (containment := len(template & set(block)) / len(template)) >= threshold
    ]
    labeled_templates = [
        (f"t{t % 5}", " ".join(template)) for t, template in enumerate(templates)
    ]
    docs = documents(spark, [".\n".join(map(" ".join, blocks)) for blocks in texts])
    assert len(expected) > 100
    assert_same_rows(
        LicenseScanner(labeled_templates, threshold=threshold).matches(docs), expected
    )


def test_reports_expected_phrase_and_template_matches(spark):
    modified_mit_text = """Permission is granted, free of charge, to any person obtaining a
        copy of this software and associated documentation files (the "Software"), to deal
        in the Software without limits"""
    cases = [
        ("CC-BY; cc\n\nby", 4, 2, 0, 2, "cc-by", "cc-by", 1.0),
        (
            "x ALL_RIGHTS reserved. CC BY-NC",
            *(7, 2, 1, 4, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        ),
        ("Released under the MIT License.", 5, 0, None, None, "", "mit", 1.0),
        (modified_mit_text, 28, 0, None, None, "", "mit", 22 / 24),
        (
            "écc by, cc byé, all rights, general public licenses",
            9,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        ("The MIT campus.\nA license to drive.", 7, 0, None, None, "", "", 0.0),
        (None, 0, 0, None, None, "", "", 0.0),
        (
            prose(0, 90_000) + " General Public License",
            90003,
            1,
            90000,
            90000,
            "gpl",
            "gpl",
            1.0,
        ),
    ]
    report = LicenseScanner().report(documents(spark, [text for text, *_ in cases]))
    assert_same_rows(report, [(n, *case[1:]) for n, case in enumerate(cases)])
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report))


def test_reports_each_edge_case_row_independently(spark):
    rows = [
        *make_edge_case_rows(),
        (7_000, "The MIT License"),
        (None, "The MIT License"),
    ]
    report = LicenseScanner().report(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, "mit" * (text == "The MIT License")) for doc_id, text in rows]
    assert_same_rows(report.select("doc_id", "labels"), expected)
    assert LicenseScanner().report(documents(spark, [])).isEmpty()


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="with words"):
        LicenseScanner([("x", "...")])

"""Licence detection by an exact set-similarity join (Xiao et al., 2008), using only built-ins.

A text block matches a template if it contains enough of the template's distinct words. Words are
ordered by their block frequency across the corpus, rarest first. Two sets with enough overlap
must then share a word in their short prefixes, so only those rare words are used as join keys
(prefix filtering). Length and positional filters prune the candidate pairs, and the rest are
verified. The filters produce no false negatives, and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    collect_set,
    concat,
    exists,
    flatten,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from shelfrank.functions import sql
from shelfrank.llm.columns import indices, let, named_struct, text_or_empty_string
from shelfrank.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from shelfrank.storage import store

# Matches a run of ASCII letters, digits and non-ASCII characters. Expects lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A block ends with a line that ends a sentence, or at a blank line. Wrapped lines stay together.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


@dataclass(frozen=True)
class LicenseScanner:
    """Matches (label, text) ``phrases`` word for word, and ``templates`` by containment.

    Containment is the fraction of a template's distinct words found in a block; a match needs at
    least ``threshold``. Matching is case-insensitive. Null text is treated as empty, ids are passed
    through and may be null, duplicate rows are reported separately, and tied templates are all
    reported. Other columns are ignored, and an empty input produces no rows.
    """

    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES
    threshold: float = 0.9

    def __post_init__(self) -> None:
        word_lists = [_words(text) for _, text in (*self.templates, *self.phrases)]
        if not (
            self.templates
            and self.phrases
            and all(word_lists)
            and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "give phrases and templates with words, and a threshold in (0, 1]"
            )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, block, template, label, containment) per match, with 0-based indices."""
        return self._join(self._read(docs)).drop("row")

    def report(self, docs: DataFrame) -> DataFrame:
        """Summarise the licence matches in one row per document.

        ``n_base`` counts phrase occurrences, ``first_word`` and ``last_word`` are their minimum and
        maximum start positions (null if none), and ``base_labels`` lists their labels. ``labels``
        also includes template labels; both are sorted and comma-separated. ``score`` is the
        highest containment, where a phrase match counts as 1 and no match as 0.
        """
        tokenized = self._read(docs)
        aggregations = collect_set("label").alias("labels"), F.max("containment").alias(
            "best"
        )
        template_matches = self._join(tokenized).groupBy("row").agg(*aggregations)
        phrase_labels = "array_distinct(scan.places.label)"
        all_labels = f"array_union({phrase_labels}, nvl(labels, array()))"
        return tokenized.join(template_matches.hint("merge"), "row", "left").selectExpr(
            "doc_id",
            "bigint(scan.n_words) AS n_words",
            "bigint(size(scan.places)) AS n_base",
            "bigint(array_min(scan.places.start)) AS first_word",
            "bigint(array_max(scan.places.start)) AS last_word",
            f"array_join(sort_array({phrase_labels}), ',') AS base_labels",
            f"array_join(sort_array({all_labels}), ',') AS labels",
            "if(size(scan.places) > 0, 1D, nvl(best, 0D)) AS score",
        )

    def _read(self, docs: DataFrame) -> DataFrame:
        """Tokenize the texts in a single pass, keeping only each block's template vocabulary words."""
        vocabulary = sorted(
            {word for _, text in self.templates for word in _words(text)}
        )

        def filter_to_vocabulary(block: Column) -> Column:
            return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

        def build_summary(blocks: Column, words: Column) -> Column:
            occurrences = (
                _places(words, label, _words(phrase)) for label, phrase in self.phrases
            )
            filtered_blocks = transform(blocks, filter_to_vocabulary)
            return named_struct(
                n_words=size(words), places=concat(*occurrences), blocks=filtered_blocks
            )

        block_texts = split(lower(text_or_empty_string()), BLOCK_END_PATTERN)
        block_words = transform(
            block_texts, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
        )
        scan = let(
            block_words,
            lambda blocks: let(flatten(blocks), lambda w: build_summary(blocks, w)),
        )
        row_id = monotonically_increasing_id().alias("row")
        return store(docs.select(row_id, "doc_id", scan.alias("scan")), "license-words")

    def _join(self, tokenized: DataFrame) -> DataFrame:
        blocks = tokenized.selectExpr(
            "row", "doc_id", "posexplode(scan.blocks) AS (block, words)"
        )
        word_sets = [set(_words(text)) for _, text in self.templates]
        # Safe to collect: the result is bounded by the size of the template vocabulary.
        counts = dict(
            blocks.selectExpr("explode(words) AS word")
            .groupBy("word")
            .count()
            .collect()
        )
        words_by_rarity = sorted(
            set().union(*word_sets), key=lambda word: (counts.get(word, 0), word)
        )
        word_ranks = {word: rank for rank, word in enumerate(words_by_rarity, start=1)}

        entries, prefix_words = [], set()
        for template_id, words in enumerate(word_sets):
            ranks, min_overlap = sorted(map(word_ranks.get, words)), self._needed(words)
            label = sql.string(self.templates[template_id][0])
            entries.append(
                f"struct({template_id}, {label}, {sql.array(map(str, ranks))}, {min_overlap})"
            )
            prefix_words.update(
                words_by_rarity[rank - 1]
                for rank in ranks[: len(ranks) - min_overlap + 1]
            )
        prefix_index = (
            tokenized.sparkSession.sql(f"SELECT inline({sql.array(entries)})")
            .toDF("template", "label", "wanted", "needed")
            .selectExpr("*", "posexplode(wanted) AS (at, rank)")
            .filter("at <= size(wanted) - needed")
        )

        global_min_overlap = min(map(self._needed, word_sets))
        rank = (
            f"int(array_position({sql.array(map(sql.string, words_by_rarity))}, word))"
        )
        prefix = f"slice(held, 1, size(held) - {global_min_overlap} + 1)"
        probes = (
            blocks.filter(size("words") >= global_min_overlap)
            .filter(exists("words", lambda word: word.isin(sorted(prefix_words))))
            .selectExpr(
                "* EXCEPT (words)",
                f"sort_array(transform(words, word -> {rank})) AS held",
            )
            .selectExpr("*", f"posexplode_outer({prefix}) AS (place, rank)")
        )
        return (
            probes.join(broadcast(prefix_index), "rank")
            .filter("size(held) >= needed")
            .filter("least(size(held) - place, size(wanted) - at) >= needed")
            .withColumn("common", array_intersect("held", "wanted"))
            # A pair joins once per shared prefix word; deduplicate by keeping only the rarest.
            .filter("size(common) >= needed AND rank = array_min(common)")
            .withColumn("containment", size("common") / size("wanted"))
            .select("row", "doc_id", "block", "template", "label", "containment")
        )

    def _needed(self, words: set[str]) -> int:
        return max(1, math.ceil(self.threshold * len(words) - 1e-9))


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _places(words: Column, label: str, phrase: list[str]) -> Column:
    """Return a (start, label) struct for each occurrence of the phrase in ``words``."""

    def matches_at(start: Column) -> Column:
        matched = lit(True)
        for offset, word in enumerate(phrase):
            matched &= words[start + offset] == word
        return matched

    n_starts = when(array_contains(words, phrase[0]), size(words) - len(phrase) + 1)
    starts = F.filter(indices(n_starts), matches_at)
    return transform(starts, lambda start: named_struct(start=start, label=lit(label)))

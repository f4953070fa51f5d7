"""Quality filtering with weak supervision (Ratner et al., 2016), using only built-in functions.

Each rule labels a document good or bad, or abstains. Rule accuracies are estimated from the votes
on the whole corpus, without ground-truth labels, and a document is kept if it is likely to be good.
A single negative vote from an unreliable rule is therefore not enough to drop it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, struct, when

from shelfrank.llm.columns import let, text_or_empty_string
from shelfrank.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from shelfrank.llm.text_measures import compute_text_metrics
from shelfrank.storage import store


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the output of ``compute_text_metrics``. The rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return the rule's vote; ``bad_if`` takes precedence over ``good_if``."""
        vote = when(expr(self.bad_if), BAD).when(expr(self.good_if), GOOD)
        return vote.otherwise(ABSTAIN).cast("tinyint")


# The constant terms prevent a short text from being labeled bad because of a phone number or link.
LABELING_RULES = (
    LabelingRule("length", "n_words < 10", "n_words >= 50"),
    LabelingRule(
        "symbols", "n_symbols > 3 + 0.1 * n_words", "n_symbols < 0.02 * n_words"
    ),
    LabelingRule(
        "marks",
        "n_punctuation > 10 + 0.12 * word_chars",
        "n_punctuation < 0.08 * word_chars",
    ),
    LabelingRule(
        "capitals", "n_upper > 10 + 0.4 * word_chars", "n_upper < 0.15 * word_chars"
    ),
    LabelingRule(
        "digits", "n_digits > 40 + 0.25 * word_chars", "n_digits < 0.05 * word_chars"
    ),
    LabelingRule(
        "letters",
        "n_letterless_words > 3 + n_words / 5",
        "n_letterless_words < n_words / 20",
    ),
    LabelingRule(
        "stop_words",
        "n_stop_words + 1 < 0.05 * n_words",
        "n_stop_words > 0.12 * n_words",
    ),
    LabelingRule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines < 0.1 * (n_lines - 1)",
    ),
    LabelingRule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that have a posterior of at least ``threshold`` and pass two hard limits.

    The limits are ``min_words``, and ``max_repeat_percent`` of words in repeated windows. A null
    text has no words, so it fails. Ids are passed through and may be null, duplicate rows each
    vote and are scored separately, and empty input produces empty output.
    """

    rules: Sequence[LabelingRule] = LABELING_RULES
    threshold: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, all metrics, votes, quality, base_failed and kept; ignore other columns."""
        scored, _ = self.judge(docs, col("doc_id"))
        return scored

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the filter, with all columns unchanged."""
        scored, _ = self.judge(docs, struct("*").alias("doc"))
        return scored.filter("kept").select("doc.*")

    def judge(
        self, docs: DataFrame, passthrough_col: Column
    ) -> tuple[DataFrame, LabelModel]:
        """Return the report, with ``passthrough_col`` as its first column, and the fitted model.

        Text metrics are computed once; fitting reads back only the stored counts.
        """
        metrics = compute_text_metrics(text_or_empty_string()).alias("measures")
        with_metrics = store(docs.select(passthrough_col, metrics), "text-measures")
        flattened = with_metrics.select("*", "measures.*").drop("measures")
        with_votes = flattened.withColumn(
            "votes", array(*(rule.vote() for rule in self.rules))
        )
        model = LabelModel.fit(with_votes, col("votes"), len(self.rules))
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        scored = with_votes.withColumns(
            {
                "quality": let(col("votes"), model.probability),
                "base_failed": (col("n_words") < self.min_words) | is_repetitive,
            }
        )
        passes_filter = ~col("base_failed") & (col("quality") >= self.threshold)
        return scored.withColumn("kept", passes_filter), model

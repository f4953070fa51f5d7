"""Exact token statistics computed from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of T tokens
has at most sqrt(2 T) + 1 distinct lengths, so the histogram stays small, and all other statistics
are derived from its suffix sums without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
)

from shelfrank.llm.tokenizing import token_count
from shelfrank.operators.windows import with_running_totals
from shelfrank.storage import checkpoint


@dataclass(frozen=True)
class LengthHistogram:
    """Token length histogram; ``counts`` has one (n_tokens, n_docs) row per distinct length."""

    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, tokenizer_path: str) -> LengthHistogram:
        """Build the histogram by tokenizing each ``text`` in full, without special tokens.

        A null or empty text has length 0, duplicate rows are each counted, other columns are
        ignored, and empty input produces an empty histogram.
        """
        lengths = docs.select(
            token_count(docs.sparkSession, tokenizer_path).alias("n_tokens")
        )
        return cls(
            checkpoint(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
        )

    def table(self) -> DataFrame:
        """Return each length with its suffix sums, quantile and tokens kept at that context limit.

        For any other limit L, use the row with the next greater length: truncating to L keeps
        ``total_tokens - tokens_at_least + L * docs_at_least`` tokens.
        """
        length_totals = self.counts.selectExpr(
            "*", "n_tokens * n_docs AS tokens", "0 AS corpus"
        )
        longest_first = [desc("n_tokens")]
        cumulative = with_running_totals(
            length_totals, ["corpus"], longest_first, ["n_docs", "tokens"]
        )
        return cumulative.selectExpr(
            "n_tokens",
            "n_docs",
            "running_n_docs AS docs_at_least",
            "running_tokens AS tokens_at_least",
            "(total_n_docs - running_n_docs + n_docs) / total_n_docs AS quantile",
            "running_n_docs - n_docs AS truncated_docs",
            "total_tokens - running_tokens + n_tokens * running_n_docs AS kept_tokens",
            "total_n_docs AS total_docs",
            "total_tokens",
        )

    def totals(self) -> DataFrame:
        """Return a single (total_docs, total_tokens) row, with zeros for an empty corpus."""
        return self.counts.selectExpr(
            "nvl(sum(n_docs), 0) AS total_docs",
            "nvl(sum(n_docs * n_tokens), 0) AS total_tokens",
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return (share, n_tokens) with the exact nearest-rank length quantile for each probability."""
        decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities))
        target_rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
        n_shorter_docs = col("total_docs") - col("docs_at_least")
        return (
            self.table()
            .withColumn("share", explode(decimal_probs))
            .filter(
                target_rank.between(n_shorter_docs + 1, n_shorter_docs + col("n_docs"))
            )
            .selectExpr("double(share) AS share", "n_tokens")
        )

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return (context_limit, kept_tokens, truncated_docs) for truncation at each limit."""
        # Kept tokens are concave in the limit, so the minimum of the per-row linear bounds is exact.
        upper_bound_expr = (
            "total_tokens - tokens_at_least + context_limit * docs_at_least"
        )
        return (
            self.table()
            .withColumn(
                "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
            )
            .groupBy("context_limit")
            .agg(
                expr(f"min(least({upper_bound_expr}, total_tokens)) AS kept_tokens"),
                expr(
                    "max(if(n_tokens > context_limit, docs_at_least, 0)) AS truncated_docs"
                ),
            )
        )

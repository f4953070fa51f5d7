"""Surface-level text metrics, computed as a single expression of built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.columns import WORD_PATTERN, indices, let, named_struct

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by at this are from or an have not
    der die das und den von zu mit ist nicht ein eine auf für dem des sich im
    le la les de et un une du en que qui dans pour sur est au pas
    el los las y del se por con para no su es al lo
""".split()


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace.

    * ``n_words``, ``n_distinct_words``, ``n_stop_words``, ``n_letterless_words``
    * ``n_repeat_words``: words covered by repeated 5-grams, including the first occurrence
    * ``word_chars``: code points in words, including ``n_upper``, ``n_digits``, ``n_punctuation``
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    * ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    """

    def count_chars(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_letterless_words": regexp_count(
                text, lit(r"(?:\A|\s)[^\p{L}\s]++(?!\S)")
            ),
            "n_upper": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_punctuation": count_chars(r"[\p{P}\p{S}]"),
        }
        return named_struct(
            **{name: count.cast("bigint") for name, count in metrics.items()}
        )

    # Splitting on a single literal character is much faster than regex-matching each word.
    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, which a single pass detects; only the rest need their n-grams sorted.
    N-grams are compared by 64-bit hash, and only within the same text.
    """

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, start: named_struct(window=ngram, start=start)
        )
        n_covered = let(
            let(sort_array(indexed), find_repeat_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(words[start + k] for k in range(REPEAT_WINDOW)))

    return let(
        transform(indices(size(words) - REPEAT_WINDOW + 1), hash_ngram), count_repeats
    )

"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import lit

from shelfrank.storage import create_local_df

SYLLABLES = {
    "en": "th er on an re ing tion ly wh sh ou".split(),
    "de": "sch ung ein keit lich ä ü ß ver pf zu".split(),
    "fr": "eau é è ment oi que ier aux ç elle".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to in".split(),
    "de": "der die und von nicht".split(),
    "fr": "le la de et les".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !!!",
    "a b c\x1cd\x85e \x00 f",
    "İSTANBUL ΟΔΟΣ Straße K é 😀😀 日本語のテキスト",
    "it's <|endoftext|> THEY'LL\r\nsay 'd",
    "w" * 20_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """doc id code first stays guess score lang_pred spans votes kept quality measures
    n_words size shard slot group position rank lane start length ids offset row scan words labels
    n_tokens fingerprint component_id kind status message link count _salt _slice a.b""".split()


def random_word(rng: Random, lang: str = "en") -> str:
    if rng.random() < 0.3:
        return rng.choice(FUNCTION_WORDS[lang])
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate seeded random text with ten words per sentence and three sentences per line."""
    rng = Random(f"{seed} {lang}")
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    return "".join(
        random_word(rng, lang) + separators.get(n % 30, " ") for n in range(n_words)
    ).strip()


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame, using the row index as the ID for plain texts."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    return create_local_df(spark, rows_with_ids, "doc_id bigint, text string").coalesce(
        2
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, and reused, null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 120_000)], start=1_000))
    duplicate_id_rows = [(7_000, prose(1)), (7_000, prose(1)), (7_000, prose(2, 90))]
    return [
        *rows,
        *duplicate_id_rows,
        (None, prose(3)),
        (-(2**63), prose(4)),
        (2**63 - 1, prose(5)),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})

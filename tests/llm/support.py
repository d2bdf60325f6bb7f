"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "a b c a b c a b c",
    "line\n\nline\nline \n#*$%&|<>\n",
    "no\u00a0break\u2003 space\u3000 \u0085 x\u2028 y\u1680 z\x1c \x00 \x7f \x7f end",
    "ÄÖÜ İstanbul ΟΔΟΣ. ΟΔΟΣ, e\u0301 a.\u0301 中文 字 😀 😀",
    "it's 'll we'd, x.y,z ... ,,, a.'s 1,000.5 <|endoftext|> after  \n \n  indented\r\n",
    "x" * 5000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "version row size kept spans lines host nth copy copies position fingerprint score label _salt a.b".split()


def prose(seed: int, n_words: int, syllables: str = "ka ri mo ten sul ba de ix") -> str:
    """Generate seeded random text with twelve words per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def documents(spark, rows):
    """Create a documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}

"""Synthetic documents for the corpus tests."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row document node word block spans leaks score token_ids levels s place _key_hash"
)


def documents(spark, rows):
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    docs_df = make_df(spark, "doc_id long, text string", list(rows))
    return docs_df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS.split()}
    )


def generate_words(
    seed, count, syllables=("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu")
):
    """Generate a list of ``count`` synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed, count):
    return " ".join(generate_words(seed, count))


def replace_words(words, positions, prefix="x"):
    """Join ``words`` into a string, replacing those at ``positions`` with unique tokens."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)
    )


def collect_by_id(df, column):
    return {row.doc_id: row[column] for row in df.collect()}

"""Helpers for small synthetic corpora, and edge cases that every operator must handle."""

import random
import re

from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two\t\twords \n",
    "Éa ÉA\N{NO-BREAK SPACE}x 日本語 \U0001f600\0 ß",
    "x" * 70_000,
    "ab " * 30_000,
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row variant start block slice shard home spans cut leaf tokens epochs sums noise part digest "
    "root count word rare_ids doc_key turns keep n_words n_removed n_tokens ids epoch a.b"
).split()


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df):
    """Add a column with the literal value "extra" for each of ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    """Split text on ASCII whitespace, returning an empty list for null."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed, n_words, vocabulary=5000):
    """Generate ``n_words`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with new words at ``n_edits`` random positions."""
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return edited

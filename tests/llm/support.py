"""Synthetic documents and shared helpers for the text operator tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc page found host key line number bucket bytes spans ids score kept w mask".split()

# Synthetic texts covering null, whitespace, Unicode and tokenization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One  TWO",
    "a\tb\x0bc\x0cd\re \n f g\x1ch i ",
    "ÉCOLE école İ ß 日本語 🙂🙂 é \x00 ٣٤ ½",
    "it's we'RE 'll''ve  'd x's's's <|endoftext|>",
    "#*$%&|<> " * 30,
    "same line\nsame line\n\n \nsame line\r\n",
]


def random_text(seed, n_words):
    """Generate seeded random words that are unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return spark.createDataFrame([(*row, "site")[:3] for row in rows], DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def count_rows(df, *columns):
    """Collect the rows into a Counter of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

"""Synthetic documents shared by the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCS_SCHEMA = "doc_id long, text string"

# Names the operators use for their output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "spans",
    "n_words",
    "kept",
    "label",
    "size",
    "ids",
    "length",
    "row",
    "features",
    "a.b",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ka lo mi ter sun bra vel nor di pa que shi",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, unusual whitespace and scripts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Ünï\xa0çode stays 梦梦 😀 together\x1c\x00 ▁ <|endoftext|>"),
        (6, generate_text(6, 60_000)),
        (7, "x" * 20_000),
        (8, generate_text(8, 80)),
        (8, generate_text(8, 80)),
        (8, generate_text(9, 80)),
        (None, generate_text(10, 80)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return create_dataframe(spark, rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def with_extra_columns(rows: list[tuple]) -> list[tuple]:
    """Append to each row the extra column values that ``documents`` adds."""
    return [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]

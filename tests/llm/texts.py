"""Helpers for building small document DataFrames in tests. All generated words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo wé zü".split()

# Inputs that tend to expose bugs in splitting, case folding and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two  WORDS ",
    "É é İ ß ﬁ e\u0301 日本語のテキスト 👩\u200d🚀",
    "a\u00a0b \u2003 c\x1cd\x85 \u3000e\x00f",
    "it's 3.14, we'll see... <|endoftext|>\n\n\n  # | & \r\n",
    "x" * 3000,
]


def make_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_prose(num_words: int, seed: int) -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    separators = (
        ".\n" if i % 36 == 0 else ". " if i % 12 == 0 else " "
        for i in range(1, num_words + 1)
    )
    return "".join(
        word + separator
        for word, separator in zip(make_words(num_words, seed), separators)
    ).strip()


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its doc_id."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(
        partitions
    )


def collect_sorted(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()

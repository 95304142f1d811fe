"""Synthetic test data: text in three artificial languages, and edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi nu pa ro ta vi ya ze".split(),
    "bb": "brü chen eck ich pf sch stra ung wer zwö".split(),
    "cc": "да же ко ли мо на ру ст ть ще".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words, grouped into sentences of about ten words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences, start = [], 0
    while start < n_words:
        end = start + rng.randint(4, 16)
        sentences.append(" ".join(words[start:end]).capitalize() + ".")
        start = end
    return " ".join(sentences)


LONG_TEXT = generate_text(random.Random(0), 200_000)

# Covers null and blank texts, a text longer than any chunk, a duplicate row, a duplicate text and an all-null row.
EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \n\t", "aa", None),
    (4, LONG_TEXT, "aa", "books"),
    (5, "Kalo minu paro.", "aa", "web"),
    (5, "Kalo minu paro.", "aa", "web"),
    (6, "Kalo minu paro.", "aa", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``extra_columns``, columns that collide with operators' internal names, and one that needs quoting."""
    default_columns = ["row", "id", "key", "count", "position", "_salt", "a.b"]
    return df.withColumns(
        dict.fromkeys([*default_columns, *extra_columns], lit("extra"))
    )


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_ROWS`` and add columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS), *extra_columns
    )

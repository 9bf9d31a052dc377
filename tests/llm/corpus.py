"""Helpers for building small test corpora. All words, junk and edge-case texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "th er in on ing ed ble sh wh ea".split(),
    "east": "sch ein ung keit pf tz ä ü ge ach".split(),
    "south": "ción ll ñ ez os ado que rr í ja".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "Two words",
    "12 34 ?!",
    "İstanbul ΣΟΦΟΣ straße é ́x",
    "no break and\u0085next\x1cline\x00nul",
    "😀 𝒳 漢字かな 😀😀",
    "it's <|endoftext|> we'll<|startoftext|>",
    "x" * 3000,
]


class TextGenerator(random.Random):
    """Seeded generator of synthetic text."""

    def words(self, count: int, lang: str = "north") -> list[str]:
        syllables = SYLLABLES[lang]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def line(self, n_words: int, lang: str = "north") -> str:
        return " ".join(self.words(n_words, lang))

    def text(self, n_lines: int, lang: str = "north") -> str:
        return "\n".join(
            f"{self.line(self.randint(25, 50), lang)}." for _ in range(n_lines)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            words[self.randrange(len(words))] = self.line(1)
        return " ".join(words)

    def junk(self, lang: str = "north") -> str:
        words = self.words(80, lang)
        return self.choice(
            [
                " ".join(word + self.choice("#$%&*") * 3 for word in words),
                " ".join(f"{word.upper()}!!" for word in words),
                " | ".join(words),
                " ".join(words[:1] * 80),
            ]
        )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a multi-partition DataFrame with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame in reverse order, using each text's index as its doc_id."""
    return make_df(
        spark, reversed(list(enumerate(texts))), doc_id="int64", text="string"
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by doc_id."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]

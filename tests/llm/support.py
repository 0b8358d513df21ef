"""Synthetic test corpora and simple reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.sql_files import load_sql

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "row",
    "size",
    "class_id",
    "version",
    "weight",
    "label",
    "count",
    "document",
    "_salt",
    "a.b",
)


def random_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeiklmnorstuéñ", k=rng.randint(2, 8)))
        for _ in range(length)
    ]


def random_text(seed: int, length: int) -> str:
    return " ".join(random_words(seed, length))


def apply_random_edits(
    items: Sequence, num_edits: int, seed: int, alphabet: Sequence = "xyz"
) -> list:
    rng, items = random.Random(seed), list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) or 1)
        num_deleted, num_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        items[position : position + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return items


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_corpus_with_ids(spark, list(enumerate(texts)))


def make_corpus_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


LONG_TEXT = "\n".join(random_text(seed, 100) for seed in range(1000, 2200))

# Covers null and empty text, a null ID, a duplicate row, duplicate text, text with no words, and a 120,000-word text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, random_text(1, 30)),
    (4, random_text(2, 30)),
    (4, random_text(2, 30)),
    (5, random_text(2, 30)),
    (6, "?! \x00 ..."),
    (7, LONG_TEXT),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_ROWS` with a partly null `source` column and extra columns with conflicting names."""
    df = make_corpus_with_ids(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.when(F.col("doc_id") != 5, "web")
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance by filling the full dynamic programming table row by row."""
    symbol_ids = {symbol: symbol_id for symbol_id, symbol in enumerate(right)}
    right_ids = np.array([symbol_ids[symbol] for symbol in right])
    row = columns = np.arange(len(right) + 1)
    for row_index, symbol in enumerate(left, start=1):
        from_previous_row = np.append(
            row_index,
            np.minimum(
                row[1:] + 1, row[:-1] + (right_ids != symbol_ids.get(symbol, -1))
            ),
        )
        row = np.minimum.accumulate(from_previous_row - columns) + columns
    return int(row[-1])


def collect_by_id(df: DataFrame) -> dict[int | None, Mapping]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_sql(data_dir: str, query_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(load_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

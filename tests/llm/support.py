"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

import lakemart.llm
from lakemart.llm.tables import SCHEMAS
from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é 漢字 😀 z\x00",
    "\n\n",
    "a" * 5000,
    "word " * 3000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES[:6]) for a in _SYLLABLES for b in _SYLLABLES
]
_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from a synthetic vocabulary with Zipf-like word frequencies."""
    return " ".join(rng.choices(VOCABULARY, _WEIGHTS, k=n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_words = [f"new{rng.randrange(10**6)}"]
        words[index : index + 1] = rng.choice(
            [new_words, [*new_words, words[index]], []]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, each set to the string literal ``extra``."""
    return df.withColumns({name: F.lit("extra") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run one of the package's SQL files in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(
            (
                Path(lakemart.llm.__file__).parent / "sql" / f"{query_name}.sql"
            ).read_text()
        ).to_arrow_table()

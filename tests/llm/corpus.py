"""Synthetic documents and plain Python reference helpers for verifying results."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from hashlib import sha256
from importlib import resources
from pathlib import Path
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.local import local_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c\x1cd",
    "é😀\0 É",
    "\n\nx\n\nx\nx \n",
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "spans",
    "size",
    "key",
    "digest",
    "kept",
    "variant",
    "group",
    "input_0",
    "N_Tokens",
    "a.b",
    "row",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, word_count: int) -> str:
    """Generate random words, twelve per line."""
    rng = Random(str(seed))
    random_words = (
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(word_count)
    )
    return "".join(
        word + (" " if i % 12 else "\n") for i, word in enumerate(random_words, 1)
    ).rstrip()


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words(text))
    )


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``, adding conflicting columns."""
    docs_df = local_rows(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(
            (resources.files("landfall.llm") / f"{query_name}.sql").read_text()
        ).to_arrow_table()

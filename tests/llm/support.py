"""Helpers for building small corpora to test the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df

# Synthetic edge cases: blank, non-alphabetic, unusual whitespace, non-BMP characters, very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "12345 ### --- 678",
    "no break space\x85here and\x00null",
    "İstanbul STRASSE Straße ÀÉ 😀😀 𝒜 é",
    "line\r\nline\r\nline\n\n \n \nline\r",
    "a a a a a a a a a a a a",
    "x" * 200_000,
    " ".join(f"w{i * i % 9973}" for i in range(40_000)),
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    """Generate random words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns set to "mine" whose names may collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def read_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def write_corpus(corpus_dir: Path, **tables: Iterable) -> str:
    """Write all corpus tables as Parquet, leaving any unspecified tables empty."""
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table_name, [])),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)

"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(column: str = "text") -> Column:
    """Count the words in each value of a text column, returning 0 for null."""
    return F.size(split_words(text_or_empty(column))).cast("bigint")


def uniform(key: Column | str, salt: str) -> Column:
    """Hash ``key`` and ``salt`` to a deterministic uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 12) + 0.5) / 2.0**52


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from re-evaluating ``value`` at each reference."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is passed through ``explode`` so that downstream filters do not recompute it.
    """
    temp_col = temp_column_name()
    exploded_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {name: F.col(temp_col)[name] for name in fields}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"

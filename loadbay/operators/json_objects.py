"""Strict parsing of JSON text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.json_values import json_member

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


@dataclass(frozen=True)
class JsonField:
    """A column extracted from a JSON object. If ``reason`` is set, readers reject lines without it."""

    name: str
    extract: Callable[[Column, str], Column]
    path: str
    parse: Callable[[Column], Column] = lambda value: value
    reason: str | None = None


def expand_json(df: DataFrame, column: str, fields: Sequence[JsonField]) -> DataFrame:
    """Add a column per field, plus ``<column>_ok``, which is true if the text is one JSON object."""
    document = F.col("_document")
    return (
        with_json_object(df, column, "_document")
        .withColumn(f"{column}_ok", document.isNotNull())
        .withColumns(
            {field.name: field.extract(document, field.path) for field in fields}
        )
        .withColumns({field.name: field.parse(F.col(field.name)) for field in fields})
        .drop("_document")
    )


def with_json_object(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Parse ``column`` into a variant column, which is null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is parsed as
    ``[<text>,<its hash>]``. The hash is a sentinel: it is the second element only if the text is
    a single complete value.
    """
    text = F.col(column)
    sentinel = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    # Filters are not pushed below a generator, so each string is parsed once however it is used.
    return (
        df.withColumn(
            "_sealed",
            F.explode(F.array(F.when(text.rlike(_OBJECT_START_PATTERN), parsed))),
        )
        .withColumn(
            output_col, F.when(is_single_value, json_member(F.col("_sealed"), "$[0]"))
        )
        .drop("_sealed")
    )

"""CSV and JSON Lines readers with declared fields. Malformed lines are flagged, never fatal.

Spark's built-in CSV and JSON readers tolerate stray quotes, padded numbers, numbers in place of
strings and text after the closing brace. These records need to be quarantined, so the files are
read as text and each line is validated and parsed with column expressions.

Both readers return the declared fields, ``reject_reason`` and ``rejected_line``. Valid rows
populate only the fields; rejected rows populate only the first matching reason and the raw line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.text import empty_to_null, is_full_match
from loadbay.operators.json_objects import JsonField, expand_json

# A CSV field is either fully quoted with inner quotes doubled, or has no quotes or commas.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_CSV_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


@dataclass(frozen=True)
class CsvField:
    """A CSV field definition. If ``parse`` returns null, the line is rejected with ``reason``."""

    name: str
    parse: Callable[[Column], Column] = lambda text: text
    reason: str | None = None
    may_be_empty: bool = False


def read_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[CsvField],
    skipped_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Read one CSV record per line, rejecting lines with the wrong field count as ``shape``."""
    return parse_delimited_lines(spark.read.text(path), fields, skipped_prefixes)


def parse_delimited_lines(
    lines: DataFrame,
    fields: Sequence[CsvField],
    skipped_prefixes: Sequence[str] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse the CSV lines in the ``value`` column, preserving ``passthrough_columns``."""
    line = F.col("value")
    raw_columns = {field.name: F.col(f"_{field.name}") for field in fields}
    parsed_df = (
        lines.filter(is_record(line, skipped_prefixes))
        .withColumn("_cells", _split_csv_line(line))
        .withColumns(
            {
                f"_{name}": _unquote(F.get("_cells", i))
                for i, name in enumerate(raw_columns)
            }
        )
        .withColumns(
            {field.name: field.parse(raw_columns[field.name]) for field in fields}
        )
    )
    reject_rules = [("shape", ~F.array_size("_cells").eqNullSafe(len(fields)))]
    for field in fields:
        if field.reason:
            must_parse = (
                raw_columns[field.name].isNotNull()
                if field.may_be_empty
                else F.lit(True)
            )
            reject_rules.append((field.reason, must_parse & F.col(field.name).isNull()))
    return _mark_rejects(
        parsed_df, list(raw_columns), reject_rules, passthrough_columns
    )


def read_json_lines(
    spark: SparkSession, path: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Read one JSON object per non-blank line; anything else is rejected as ``json``."""
    lines = spark.read.text(path).filter(F.btrim("value", F.lit(" \t")) != "")
    parsed_df = expand_json(lines, "value", fields)
    reject_rules = [("json", ~F.col("value_ok"))]
    reject_rules += [
        (field.reason, F.col(field.name).isNull()) for field in fields if field.reason
    ]
    return _mark_rejects(parsed_df, [field.name for field in fields], reject_rules)


def is_record(line: Column, skipped_prefixes: Sequence[str]) -> Column:
    """Return whether a line is a data record rather than an empty line, header or comment."""
    condition = line != ""
    for prefix in skipped_prefixes:
        condition &= ~line.startswith(prefix)
    return condition


def _split_csv_line(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(terminated, f"(?:(?:{_CSV_FIELD_PATTERN}),)++"),
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),")),
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(cell.startswith('"'), unquoted).otherwise(cell))


def _mark_rejects(
    parsed_df: DataFrame,
    field_names: Sequence[str],
    reject_rules: Sequence[tuple[str, Column]],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    first_reason = F.coalesce(
        *[F.when(condition, reason) for reason, condition in reject_rules]
    )
    is_valid = F.col("reject_reason").isNull()
    return parsed_df.withColumn("reject_reason", first_reason).select(
        *passthrough_columns,
        *[F.when(is_valid, F.col(name)).alias(name) for name in field_names],
        "reject_reason",
        F.when(~is_valid, F.col("value")).alias("rejected_line"),
    )

"""Typed accessors for parsed JSON. Values of the wrong type become null and are never coerced."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_member(document: Column, path: str) -> Column:
    """Extract the value at a JSON path such as ``$.method.type`` as a variant."""
    return F.try_variant_get(document, path, "variant")


def json_string(document: Column, path: str) -> Column:
    """Extract the decoded string at ``path``."""
    # Any variant can be cast to string, but only a JSON string can be cast to binary.
    return F.try_variant_get(document, path, "binary").cast("string")


def json_integer(document: Column, path: str) -> Column:
    """Extract the integer literal at ``path`` if it fits a bigint. ``1.0`` and ``1e2`` give null."""
    is_integer = F.schema_of_variant(json_member(document, path)) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, "bigint"))


def json_array(document: Column, path: str) -> Column:
    """Extract the array at ``path`` as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.isNotNull(), "number")
    )

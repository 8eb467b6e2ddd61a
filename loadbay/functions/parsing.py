"""Strict string parsers that return null for malformed input.

Spark's casts are lenient: they trim, round, and accept exponents and partial dates. Each parser
therefore validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.dates import timestamp_to_ntz
from loadbay.functions.money import MONEY_TYPE
from loadbay.functions.text import is_full_match

# Accepted formats: yyyy-MM-dd from year 1, HH:mm:ss, and Z or a UTC offset of at most 18 hours.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ZONE = "(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` if it fully matches ``pattern``; otherwise return null."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse an unsigned id of up to 18 digits, which always fits in a bigint."""
    return cast_if_matches(text, "[0-9]{1,18}", "bigint")


def parse_money(text: Column, *, cents_required: bool = False) -> Column:
    """Parse an amount with up to ten integer digits and up to two decimal places."""
    fraction_pattern = r"\.[0-9]{2}" if cents_required else r"(?:\.[0-9]{1,2})?"
    return cast_if_matches(text, "-?[0-9]{1,10}" + fraction_pattern, MONEY_TYPE)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return cast_if_matches(text, _DATE, "date")


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``dd.MM.yyyy`` format."""
    dotted_date_pattern = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"
    return parse_iso_date(F.regexp_replace(text, dotted_date_pattern, "$3-$2-$1"))


def parse_zoned_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset into a UTC TIMESTAMP_NTZ."""
    return timestamp_to_ntz(
        cast_if_matches(text, f"{_DATE}T{_TIME}{_ZONE}", "timestamp_ltz")
    )


def parse_yes_no(text: Column) -> Column:
    """Parse y/yes/true/1 or n/no/false/0 as a boolean, ignoring ASCII case."""
    is_yes = is_full_match(text, "(?i)y|yes|true|1")
    is_no = is_full_match(text, "(?i)n|no|false|0")
    return F.when(is_yes, True).when(is_no, False)

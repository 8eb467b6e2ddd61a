"""Text cleaning and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace found in manually entered fields: space, tab, CR, LF and no-break space.
WHITESPACE = " \t\r\n\N{NO-BREAK SPACE}"
MIN_PHONE_DIGITS = 7


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty or space-only strings with null, leaving other values untrimmed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.trim(text) != "", text)


def normalise_code(code: Column | str) -> Column:
    """Trim spaces from a code and uppercase it for use as a lookup key."""
    return F.upper(F.trim(code))


def email_match_key(email: Column | str) -> Column:
    """Trim and lowercase an email for account matching; return null if it has no ``@``."""
    cleaned = F.lower(F.trim(email))
    return F.when(cleaned.contains("@"), cleaned)


def standard_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse its whitespace; return null if it is blank."""
    return empty_to_null(
        F.lower(F.trim(F.regexp_replace(name, f"[{WHITESPACE}]+", " ")))
    )


def standard_email(email: Column | str) -> Column:
    """Trim and lowercase an email; return null unless it is ``text@text`` with no whitespace."""
    cleaned = F.lower(F.btrim(email, F.lit(WHITESPACE)))
    part_pattern = f"[^@{WHITESPACE}]+"
    return F.when(is_full_match(cleaned, f"{part_pattern}@{part_pattern}"), cleaned)


def standard_phone(phone: Column | str) -> Column:
    """Extract a phone number's ASCII digits; return null if fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def standard_code(code: Column | str) -> Column:
    """Trim whitespace from a code and uppercase it; return null if it is blank."""
    return empty_to_null(F.upper(F.btrim(code, F.lit(WHITESPACE))))


def text_pattern(text: Column | str) -> Column:
    """Build a format mask with ``9`` for each ASCII digit and ``a`` for each run of letters."""
    return F.regexp_replace(F.translate(text, "012345678", "9" * 9), r"\p{L}+", "a")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order; return null if none is true."""
    matching_names = [F.when(condition, name) for name, condition in conditions.items()]
    return empty_to_null(F.concat_ws(",", *matching_names))

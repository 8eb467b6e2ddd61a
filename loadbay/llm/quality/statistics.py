"""Per-document text statistics, computed with built-in expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    expand_struct,
    split_words,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Maps each ratio column to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``, and the ``RATIOS`` derived from them.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that contain a word
    and duplicate an earlier line, and ``n_repeat_words`` the words in 5-grams that occur more than
    once. All statistics are 0 for null or empty text. All rows are preserved, including duplicates,
    and existing columns with the same name as a statistic are overwritten.
    """
    counts = evaluate_once(
        text_or_empty(),
        lambda text: evaluate_once(
            split_words(text), lambda w: _compute_text_counts(text, w)
        ),
    )
    ratios = {
        name: F.coalesce(F.try_divide(*pair), F.lit(0.0))
        for name, pair in RATIOS.items()
    }
    return expand_struct(docs, counts).withColumns(ratios)


def _compute_text_counts(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_punctuation": F.regexp_count(text, F.lit(r"\p{P}")),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram.

    Duplicates are found by sorting in two passes: first on integers that pack an n-gram's hash
    (high bits) and start index (low bits), then on the text of the n-grams whose hash repeats.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 31) + start
    )
    candidates = _filter_duplicate_entries(
        packed_keys, lambda key: F.shiftright(key, 31)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    return evaluate_once(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return evaluate_once(F.sort_array(entries), keep_adjacent_duplicates)

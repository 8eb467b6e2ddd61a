"""Vectorised tokenisation and token hashing, without allocating a Python object per token."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Character class bit flags. Caseless letters count as lowercase; whitespace has no flag.
LOWER, UPPER, DIGIT, SYMBOL = 1, 2, 4, 8
BATCH_CHARACTERS = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """Parallel arrays with one entry per token (an alphanumeric run or a single symbol).

    ``start`` and ``end`` are code point offsets into the text at index ``text_no``. ``word`` holds
    the token's hash and ``stems`` its prefix hashes, all case- and accent-insensitive.
    """

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    stems: list[np.ndarray]
    first_class: np.ndarray
    all_classes: np.ndarray


def batch_by_characters(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[str]]:
    """Yield the texts in order, in batches sized for the CPU cache. Texts are never split."""
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text.as_py())
        num_chars += len(batch[-1]) + 1
        if num_chars >= BATCH_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def tokenise(texts: Sequence[str], stem_lengths: Sequence[int] = ()) -> Tokens:
    """Return the tokens in reading order. A token's values do not depend on the other texts."""
    code_points = np.frombuffer(
        ("\n".join(texts) + "\n").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    classes, folded = _describe(code_points)
    in_word = (classes & (LOWER | UPPER | DIGIT)) != 0
    word_continues = in_word[:-1] & in_word[1:]
    start = np.flatnonzero((classes != 0) & ~np.append(False, word_continues))
    end = np.flatnonzero((classes != 0) & ~np.append(word_continues, False)) + 1

    # A substring's polynomial hash is the difference of two prefix sums, corrected for its offset.
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(folded * powers))
    inverse_powers = powers[::-1][start] * np.uint64(
        pow(_HASH_BASE, -len(code_points), 1 << 64)
    )

    def hash_prefixes(stop: np.ndarray) -> np.ndarray:
        return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers)

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_no = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    return Tokens(
        text_no=text_no,
        start=start - text_starts[text_no],
        end=end - text_starts[text_no],
        word=hash_prefixes(end),
        stems=[
            hash_prefixes(np.minimum(end, start + length)) for length in stem_lengths
        ],
        first_class=classes[start],
        all_classes=np.bitwise_or.reduceat(classes, start),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to avalanche the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _describe(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code point's character class and its lowercase form without accents."""
    occurrences = np.bincount(code_points)
    classes = np.zeros(len(occurrences), np.uint8)
    folded = np.zeros(len(occurrences), np.uint64)
    for code_point in np.flatnonzero(occurrences).tolist():
        character = chr(code_point)
        classes[code_point] = _classify_character(character)
        base, *accents = unicodedata.normalize("NFD", character.lower())
        folded[code_point] = (
            ord(base) if all(map(unicodedata.combining, accents)) else code_point
        )
    return classes[code_points], folded[code_points]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return UPPER if character.isupper() else LOWER
    if category == "N":
        return DIGIT
    return 0 if character.isspace() else SYMBOL

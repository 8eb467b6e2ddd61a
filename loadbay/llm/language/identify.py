"""Train a language classifier on labelled documents and apply it to full texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.columns import text_or_empty, expand_struct
from loadbay.llm.language.network import ByteNetwork, split_into_windows, train_network
from loadbay.llm.sampling import bounded_sample, excerpt
from loadbay.llm.tokens import batch_by_characters

UNDETERMINED = "und"

# Digits and most punctuation carry no language signal, so they are stripped from the input.
_IGNORED_BYTES = (string.digits + string.punctuation.replace("'", "")).encode()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each class. Only a few kilobytes in size."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return the predicted language and score for each text.

        The score is the mean probability over the text's windows, weighted by letter count.
        """
        if self.network is None:
            return [(UNDETERMINED, 0.0)] * len(texts)
        windows, offsets = split_into_windows(
            [_normalise_and_encode(text) for text in texts]
        )
        is_letter = ((windows >= ord("a")) & (windows <= ord("z"))) | (windows >= 0x80)
        weighted_probs = self.network.probabilities(windows) * is_letter.sum(
            axis=1, keepdims=True
        )
        return [
            (
                (self.languages[scores.argmax()], scores.max() / scores.sum())
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, scores in zip(texts, np.add.reduceat(weighted_probs, offsets))
        ]


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    excerpt_chars: int = 1_000,
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Fit a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a sample of at most ``max_examples`` documents, stratified equally by language.
    Each contributes an excerpt of ``excerpt_chars`` characters from a random offset. Increase
    ``filters_per_width`` and ``steps`` for dozens of languages. Returns an empty model if there
    are no examples.
    """
    labelled = docs.filter(F.isnotnull("lang") & text_or_empty().rlike(r"\p{L}"))
    excerpts = labelled.select(
        "doc_id", "lang", excerpt(excerpt_chars).alias("excerpt")
    )
    sample = bounded_sample(excerpts, max_examples, F.col("lang"))
    examples = sorted(sample.select("lang", "excerpt").collect())
    if not examples:
        return LanguageModel()
    languages = tuple(sorted({example.lang for example in examples}))
    labels = np.array([languages.index(example.lang) for example in examples])
    encoded_texts = [_normalise_and_encode(example.excerpt) for example in examples]
    return LanguageModel(
        languages, train_network(encoded_texts, labels, filters_per_width, steps)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full ``text`` as the only input.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model
    is empty. Ties go to the first language in code point order. All rows are preserved, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            pred
            for batch in batch_by_characters(texts)
            for pred in model.predict(batch)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return expand_struct(docs, predict(text_or_empty()))


def _normalise_and_encode(text: str) -> bytes:
    return text.lower().encode().translate(None, _IGNORED_BYTES)

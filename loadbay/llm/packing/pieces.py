"""Tokenise documents and split them into chunks that fit the context window."""

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadbay.llm.columns import text_or_empty

CONTEXT_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenizer regex, and the bytes that its alphabet maps to themselves.
PRETOKENIZER_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CHUNK_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
}
_DOCUMENTS_PER_BATCH = 1_000


def tokenise_and_chunk(
    docs_df: DataFrame, tokenizer_file: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into chunks of ``window`` tokens.

    A document's last chunk may be shorter. Each chunk has its ``doc_id``, its ``start`` and
    ``length`` in tokens, the document's token count as ``doc_tokens``, and its ``ids`` as
    little-endian 32-bit integers. Null or empty text yields one chunk containing only ``end_id``.
    Each row is treated as a separate document, even if its id is null or duplicated. Other columns
    are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    chunk_type = pa.struct(
        {**dict.fromkeys(_CHUNK_COLUMNS, pa.int64()), "ids": pa.binary()}
    )

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache one encoder per Python worker on the broadcast value, which shares its lifetime.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TokenEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                chunks = []
                for doc_id, text in zip(
                    *batch.slice(offset, _DOCUMENTS_PER_BATCH).columns
                ):
                    token_ids = np.concatenate(
                        [encoder.encode(text.as_py()), end_token]
                    )
                    chunks += _iter_chunks(doc_id.as_py(), token_ids, window)
                yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        chunk_documents,
        ", ".join([*map(" ".join, _CHUNK_COLUMNS.items()), "ids binary"]),
    )


class TokenEncoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    Plain byte-level BPE definitions use ``tiktoken``, which produces the same ids six times faster.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._fast = _as_tiktoken(json.loads(definition))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``, without truncation."""
        if self._fast is None:
            return self._encode_generally(text)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex fails on about a million consecutive whitespace characters.
            return self._encode_generally(text)

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _iter_chunks(
    doc_id: int | None, token_ids: np.ndarray, window: int
) -> Iterator[tuple]:
    for start in range(0, len(token_ids), window):
        chunk = token_ids[start : start + window]
        yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def _as_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get("use_regex"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    codepoint_to_byte = {byte: byte for byte in PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    token_ids = [model["vocab"].get(token) for token in tokens]
    if None in token_ids or token_ids[256:] != sorted(set(token_ids[256:])):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks={
            t.translate(codepoint_to_byte).encode("latin-1"): i
            for t, i in zip(tokens, token_ids)
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )

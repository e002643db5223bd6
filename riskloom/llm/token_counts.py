"""Exact token counts of whole texts, huge ones included.

A long text is encoded in overlapping chunks. Two neighbouring encodings are
spliced at a boundary that both have inside the overlap and that no context can
move: white space after other text, or punctuation after a letter, where the
vocabulary's pattern always begins a new piece. If an overlap has no such
boundary it is widened, up to encoding both chunks as one. Texts with extremely long
runs of white space are left to the ``tokenizers`` library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import byte_level_encoder, library_encoder, tokenizer_file

CHUNK = 32_768
OVERLAP = 512
TOKEN_LIMIT = 1024
#: Characters before a chunk's end that may belong to an added token which the end cuts.
MARGIN = 64
#: The fast encoder's pattern gives up on white space of some 700,000 characters.
LONG_GAP = regex.compile(r"\s{100000}")
STABLE = regex.compile(r"(?<=\S)[ \t\n\r\f\v]|(?<=\p{L})[^\s\p{L}\p{N}]")


class _Chunk:
    """A chunk's place in the text and its encoding with byte offsets."""

    def __init__(self, text: str, begin: int, end: int, encoder: tiktoken.Encoding, lengths: np.ndarray) -> None:
        self.begin, self.end = begin, min(end, len(text))
        self.ends = np.cumsum(lengths[encoder.encode_to_numpy(text[begin : self.end], allowed_special="all")])

    def tokens_before(self, position: int) -> int | None:
        """Tokens up to a byte position in the chunk, or None if a token crosses it."""
        at = int(np.searchsorted(self.ends, position))
        return at + 1 if at < len(self.ends) and self.ends[at] == position else None


def _splice(text: str, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
    """Tokens of each chunk before their last common stable boundary."""
    shared = text[right.begin : left.end]
    shift = (left.ends[-1] if len(left.ends) else 0) - len(shared.encode())
    for found in reversed([m.start() for m in STABLE.finditer(shared, 1, max(1, len(shared) - MARGIN))]):
        position = len(shared[:found].encode())
        in_left, in_right = left.tokens_before(shift + position), right.tokens_before(position)
        if in_left is not None and in_right is not None:
            return in_left, in_right
    return None


def count_long_text(
    text: str, encoder: tiktoken.Encoding, lengths: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP
) -> int:
    """Tokens of a text that is encoded chunk by chunk; ``overlap`` is less than ``chunk``."""
    left, counted, dropped = _Chunk(text, 0, chunk, encoder, lengths), 0, 0
    while left.end < len(text):
        width, joined = overlap, None
        while joined is None and width < left.end - left.begin:
            right = _Chunk(text, left.end - width, left.end - width + max(chunk, 2 * width), encoder, lengths)
            joined = _splice(text, left, right)
            width *= 2
        if joined is None:  # no boundary in the whole chunk: encode it together with what follows
            left = _Chunk(text, left.begin, left.end + (left.end - left.begin), encoder, lengths)
            continue
        counted += joined[0] - dropped
        left, dropped = right, joined[1]
    return counted + len(left.ends) - dropped


def token_count(text: Column | str, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Column of token counts under a byte-level vocabulary file, at the same path on every executor.

    Added tokens in a text count as one token each, as the ``tokenizers``
    library takes them by default. A null text has 0 tokens.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder, lengths = byte_level_encoder(tokenizer)
        return pa.array(
            [
                len(encoder.encode(t, allowed_special="all"))
                if len(t) <= chunk
                else len(library_encoder(tokenizer).encode(t, add_special_tokens=False))
                if LONG_GAP.search(t)
                else count_long_text(t, encoder, lengths, chunk, overlap)
                for t in (x.as_py() or "" for x in texts)
            ],
            pa.int64(),
        )

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the 1024-token limit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Byte-pair encoders read from ``tokenizers`` JSON files, fast enough for whole corpora.

The ``tokenizers`` library is the definition of the result; encoding a corpus
through it costs several times more than the other steps of a job. Both
encoders here give its ids from the same vocabulary and merges, run by
``tiktoken``'s merge loop, and the tests hold them against the library.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies cut a text into pieces before merging.
BYTE_LEVEL_PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: How the word-end vocabulary cuts a lower-cased text; white space belongs to no piece.
WORD_END_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _read(path: str) -> tuple[dict[str, int], dict[str, int]]:
    """The vocabulary without added tokens, and the added tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {k: v for k, v in stored["model"]["vocab"].items() if k not in added}, added


@functools.cache
def byte_level_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder of a byte-level vocabulary, and each id's length in bytes."""
    vocabulary, added = _read(path)
    to_byte = _byte_of_character()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()}
    lengths = np.zeros(max([*vocabulary.values(), *added.values()]) + 1, np.int64)
    for token, i in ranks.items():
        lengths[i] = len(token)
    for token, i in added.items():
        lengths[i] = len(token.encode())
    encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=added)
    return encoder, lengths


@functools.cache
def library_encoder(path: str) -> Tokenizer:
    """The ``tokenizers`` library's own encoder, for texts that the fast ones can't take."""
    return Tokenizer.from_file(path)


def has_unassigned_characters(text: str) -> bool:
    """Whether this Python's Unicode tables don't know some character; newer tables may give it a class."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class WordEndEncoder:
    """Ids of a word-end vocabulary for whole Arrow columns of texts.

    White space separates pieces and is dropped, so the ids of a text are those
    of its words in a row. A column's distinct words are encoded once and the
    texts assembled from them.
    """

    def __init__(self, path: str) -> None:
        vocabulary, added = _read(path)
        to_byte = _byte_of_character()
        # The end mark becomes a zero byte. A last byte and its mark have a lower rank than all
        # merges, so they join first, as the vocabulary's one initial symbol.
        ranks = {
            bytes(to_byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): i
            for token, i in vocabulary.items()
            if token != WORD_END
        }
        self._merges = tiktoken.Encoding(
            "word-end", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={}
        )
        self._between = ranks[b"\n\0"]  # pieces hold no white space, so this id only separates words
        self._piece = regex.compile(WORD_END_PIECES + r"|\n")
        self._odd = regex.compile("|".join(["\0", *map(regex.escape, added)]))
        self._path = path

    def _is_odd(self, text: str) -> bool:
        """Whether a text holds added tokens, zero bytes or unknown characters, which are left to the library."""
        return bool(self._odd.search(text)) or has_unassigned_characters(text)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids begin (one more entry for the end)."""
        text = "\n".join([*words, ""])
        odd = {}
        if self._is_odd(text):
            odd = {i: word for i, word in enumerate(words) if self._is_odd(word)}
            text = "\n".join(["" if i in odd else word for i, word in enumerate(words)] + [""])
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = self._piece.findall(text)
        ids = self._merges.encode_to_numpy("\0".join([*pieces, ""])) if pieces else np.zeros(0, np.uint32)
        ends = np.flatnonzero(ids == self._between)
        counts = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        starts = np.concatenate([[0], np.cumsum(counts)])
        if odd:
            each = np.split(ids, starts[1:-1])
            for i, word in odd.items():
                each[i] = np.array(library_encoder(self._path).encode(word, add_special_tokens=False).ids, np.uint32)
            starts = np.concatenate([[0], np.cumsum([len(x) for x in each])])
            ids = np.concatenate(each)
        return ids.astype(np.uint32), starts

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids begin (one more entry for the end)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        begins = words.offsets.to_numpy()
        begins, flat = begins - begins[0], words.flatten()
        if not len(flat):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = flat.dictionary_encode()
        ids, starts = self.encode_words(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        counts = np.diff(starts)[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(starts[which] - ends[:-1], counts) + np.arange(ends[-1])
        return ids[at], ends[begins]


@functools.cache
def word_end_encoder(path: str) -> WordEndEncoder:
    """One encoder per file and Python process."""
    return WordEndEncoder(path)

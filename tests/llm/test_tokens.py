"""Packing and token counts against the tokenizers library."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import byte_level_encoder, tokenizer_file, word_end_encoder
from riskloom.llm.sequence_packing import binary_pieces, pack_sequences, packed_documents
from riskloom.llm.token_counts import count_long_text, document_token_counts, token_count

#: Made up for the test: scripts, contractions, control characters and added tokens in odd places.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Ça va?? I'll  don't 12,5 \x1c É ΣΑΣ <|endoftext|>abc a<|startoftext|>b \0 q\0z İ 'S",
    "ﬁ ｆｕｌｌ 漢字かな。次の文、続く 👩‍👩‍👧 ̈a ́b",
    "<|endoftext|>" * 40,
    "a" * 3000,
    "word " * 5000,
]


def test_word_end_ids_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoder = word_end_encoder(path)
    import pyarrow as pa

    ids, begins = encoder.encode_column(pa.array(ODD_TEXTS, pa.string()))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[begins[i] : begins[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk,overlap", [(80, 8), (200, 70), (257, 128)])
def test_spliced_counts_equal_the_library(chunk, overlap):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoder, lengths = byte_level_encoder(path)
    for text in [*filter(None, ODD_TEXTS), " ".join(filter(None, ODD_TEXTS[:5])) * 9, "x  \n  y" * 300, "   " * 400]:
        assert count_long_text(text, encoder, lengths, chunk, overlap) == len(library.encode(text).ids)


def test_binary_pieces():
    assert binary_pieces(4096 * 2 + 11) == [4096, 4096, 8, 2, 1]
    assert binary_pieces(1) == [1]


def test_packing_keeps_every_id_once(spark):
    docs = spark.createDataFrame(
        [(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(7, "again", 2)], "doc_id long, text string, length int"
    )
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), context=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.doc_tokens, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.length <= 64 and r.length & (r.length - 1) == 0
        found[r.doc_id, r.doc_tokens] += ids
    expected = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in [*ODD_TEXTS, "again"]]
    assert sorted(found.values()) == sorted(expected)


def test_queries_equal_the_library_on_stored_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in document_token_counts(spark, odd).collect():
        assert r.n_bytes == len(texts[r.doc_id].encode())
        assert r.n_tokens == len(library.encode(texts[r.doc_id]).ids)
        assert r.over_limit == (r.n_tokens > 1024)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {i: np.array(library.encode(t, add_special_tokens=False).ids + [2], "<u4") for i, t in texts.items()}
    total = 0
    for r in packed_documents(spark, odd).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        total += r.length
    assert total == sum(map(len, ids.values()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(empty, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert empty.select(token_count("text", tokenizer_file("byte_bpe_50k.json"))).count() == 0

"""Training sequences by power-of-two decomposition.

Each document's token ids, closed by an end id, are cut into pieces whose
lengths are powers of two: as many of the full context as fit, then the binary
digits of the rest, longest first. Every piece is a sequence of its own.
Batches are drawn from one length at a time, so no sequence crosses documents
and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow_batches import slices
from riskloom.llm.bpe import tokenizer_file, word_end_encoder

CONTEXT = 4096
END_ID = 2
#: Text bytes encoded at once; more share more distinct words.
ENCODED_BYTES = 4 << 20


def binary_pieces(tokens: int, context: int = CONTEXT) -> list[int]:
    """Lengths of a document's pieces, which add up to ``tokens``; ``context`` is a power of two."""
    rest = tokens % context
    return [context] * (tokens // context) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    context: int = CONTEXT,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``tokenizer`` is a
    vocabulary file at the same path on every executor. A null or empty text
    gives the end id alone. Rows are treated one by one, so repeated rows and
    ids each give their own sequences, and other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_end_encoder(tokenizer)
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, begins = encoder.encode_column(batch.column("text"))
            ids = np.insert(ids, begins[1:], end_id).astype("<u4")
            tokens = np.diff(begins) + 1
            cuts = [binary_pieces(int(n), context) for n in tokens]
            row = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            lengths = np.array([n for c in cuts for n in c], np.int64)
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            starts = ends - lengths - (np.cumsum(tokens) - tokens)[row]
            columns = [batch.column("doc_id").take(pa.array(row)), starts, lengths, tokens[row], data]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    pieces = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, from which a loader draws batches of equal shape."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Ranked lexical search: the documents that fit each item's words best, by presence masks.

Which of an item's terms a document holds is its presence mask. A block of documents
is grouped by mask, and each mask has a highest score that no document with it can
exceed. Masks are evaluated from the highest such score down, until the best documents
found so far cannot be beaten any more.

The corpus is read twice. The first pass keeps each document's length and how often it
holds the items' terms; the second ranks what was kept, without the texts. Only the
best documents of each task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.arrow_batches import slices
from riskloom.llm.stored_tables import stored
from riskloom.llm.text_arrays import FOLDED, WHITE_SPACE, TextBytes

BEST = 10
#: Text bytes of the items that are searched for at once; more items take several passes.
ITEM_BYTES = 8 << 20
#: What a term's part of a score stays below, before it is weighted.
FULL = 1_000_000


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term in a column of texts, and the text it is in.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as lower case.
    """
    table = TextBytes(texts)
    data = FOLDED[table.data]
    begin, end = table.spans(WHITE_SPACE[data])
    return table.hashes(begin, end, data), table.text_of(begin)


@dataclass
class Items:
    """The terms of some items: sorted distinct hashes, and for each item the places of its own among them."""

    hashes: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Items:
        hashes, owner = document_terms(pa.array(texts, pa.string()))
        known, which = np.unique(hashes, return_inverse=True)
        cuts = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
        return cls(known, [np.unique(part) for part in np.split(which, cuts)])


def _postings(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the ``terms`` among ``hashes`` that it holds, with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, owner = document_terms(batch.column("text"))
            lengths = np.bincount(owner, minlength=batch.num_rows)
            place = np.searchsorted(hashes, found)
            place[place == len(hashes)] = 0
            ours = hashes[place] == found if len(hashes) else np.zeros(len(found), bool)
            pairs, counts = np.unique(owner[ours] * len(hashes) + place[ours], return_counts=True)
            row, term = np.divmod(pairs, max(1, len(hashes)))
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "terms", "counts"]
            )

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


class Best:
    """The best documents of one item so far: highest score first, then the least id."""

    def __init__(self, size: int) -> None:
        self.size, self.ids, self.scores = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        first = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[first], scores[first]

    @property
    def least(self) -> int:
        """A document with a lower score has no place any more."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1


class Block:
    """Some documents by term: which hold it, and the part of their scores that it makes before weighting."""

    def __init__(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_terms: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.ids, self.owner, self.parts = ids, owner[order], parts[order]
        self.begins = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that belong to an item's best ones."""
        spans = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
        present = np.array([s.stop > s.start for s in spans], bool)
        spans, weights = [s for s, p in zip(spans, present, strict=True) if p], weights[present]
        if not spans:
            return
        highest = weights * np.array([self.parts[s].max() for s in spans])
        # One bit per term: the documents' masks, in as many 64-bit columns as the terms need.
        masks = np.zeros((-(-len(spans) // 64), len(self.ids)), np.uint64)
        for i, span in enumerate(spans):
            masks[i // 64, self.owner[span]] |= np.uint64(1 << i % 64)
        order = np.lexsort(masks)
        ordered = masks[:, order]
        begins = np.concatenate([[0], np.flatnonzero((np.diff(ordered.astype(np.int64), axis=1) != 0).any(axis=0)) + 1])
        ends = np.append(begins[1:], len(order))
        bits = np.stack([(ordered[i // 64, begins] >> np.uint64(i % 64)) & np.uint64(1) for i in range(len(spans))])
        limits = highest @ bits.astype(np.int64)

        by_limit = np.argsort(-limits, kind="stable")
        done, step = 0, 8
        while done < len(by_limit) and limits[by_limit[done]] >= best.least:
            chosen = by_limit[done : done + step]
            chosen = chosen[limits[chosen] >= best.least]
            rows = np.sort(np.concatenate([order[begins[g] : ends[g]] for g in chosen]))
            scores = np.zeros(len(rows), np.int64)
            for span, weight in zip(spans, weights, strict=True):
                owner = self.owner[span]
                at = np.minimum(np.searchsorted(owner, rows), len(owner) - 1)
                scores += np.where(owner[at] == rows, weight * self.parts[span][at], 0)
            best.add(self.ids[rows], scores)
            done, step = done + len(chosen), step * 4


def term_parts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """How much each of a document's terms adds to its score before weighting, from 0 to ``FULL``; long documents get less."""
    size = 10 + (90 * lengths * documents) // total
    return (1000 * FULL * counts) // (1000 * counts + 8 * size)


def _ranked(postings: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, size: int) -> DataFrame:
    """The best documents of each item in each task."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in items]
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
            lengths = batch.column("length").to_numpy()[owner]
            parts = term_parts(counts.flatten().to_numpy().astype(np.int64), lengths, documents, total)
            block = Block(batch.column("doc_id").to_numpy(), owner, terms.flatten().to_numpy(), parts, len(weights))
            for own, found in zip(items, best, strict=True):
                block.search(own, weights[own], found)
        item = np.repeat(np.arange(len(items)), [len(b.ids) for b in best])
        columns = [item, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return postings.mapInArrow(rank, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``size`` best documents for each row of ``items(item_id, text)``.

    A document's score adds up, over the item's distinct terms, how rare the term is times
    how much it stands out in the document; equal scores go by the least id. Items without
    terms in any document have no rows, null texts have no terms, and documents without an
    id are not found. Rows that repeat an id are ranked each on its own.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sizes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    parts = max(1, -(-(items.agg(sizes).first()[0] or 0) // ITEM_BYTES))
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        ranked = _search_part(docs, chosen, size)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _search_part(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``search_documents`` for items of at most about ``ITEM_BYTES``."""
    rows = items.collect()
    known = Items.of([row.text for row in rows])
    postings = stored(_postings(docs, known.hashes))
    documents, total = postings.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(known.hashes), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    ranked = _ranked(postings.where("doc_id is not null"), known.terms, weights, documents, total, size)

    # Each task sends its best; those of an item meet in a few places first, so that none has to take all.
    order = F.col("score").desc(), F.col("doc_id")
    near = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= size).drop("rank")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= size)
    id_type = items.schema["item_id"].dataType
    names = docs.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {id_type.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

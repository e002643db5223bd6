"""Near duplicates by a Jaccard join on word n-grams.

Documents with equal n-gram sets form a class and go on as one. MinHash bands,
as many as the wanted recall needs, bring similar classes together in buckets.
Most bucket mates in a large corpus meet by chance. Their whole signatures tell
them apart, so only classes that look alike stay candidates, and chance
meetings don't chain unrelated documents into one ever larger group. Within
each group that candidates connect, all pairs are verified on the full n-gram
sets. A large group is cut into blocks that are compared two at a time in
separate tasks, and only link counts and group roots leave them, never the
pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow_batches import slices
from riskloom.llm.components import connected_components
from riskloom.llm.text_arrays import FOLDED, WHITE_SPACE, WORD_STEP, TextBytes, mixed, windows
from riskloom.session import shared_folder

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
BAND_ROWS = 6
#: Classes per block of a large group; a task holds the n-grams of two blocks.
BLOCK = 512
#: Most classes of a bucket whose signatures one task compares. All classes of a larger bucket stay candidates.
BUCKET = 2048


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Least number of bands that brings a pair of the given similarity together with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def least_agreement(similarity: float, values: int) -> int:
    """Equal MinHash values that a pair of ``similarity`` falls short of less than once in a million times."""
    return math.floor(values * similarity - 5 * math.sqrt(values * similarity * (1 - similarity)))


def ngram_sets(texts: pa.Array, size: int = NGRAM) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer words has one n-gram of them all.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as lower case.
    """
    table = TextBytes(texts)
    data = FOLDED[table.data]
    begin, end = table.spans(WHITE_SPACE[data])
    words, owner = table.hashes(begin, end, data), table.text_of(begin)
    counts = np.bincount(owner, minlength=len(texts))
    starts, hashes = windows(words, owner, size)
    grams = np.split(hashes, np.cumsum(np.bincount(owner[starts], minlength=len(texts)))[:-1])
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.zeros(1, np.uint64)
        for word in words[first[i] : first[i] + counts[i]]:
            total = total * WORD_STEP + word
        grams[i] = mixed(total)
    return [np.unique(g) for g in grams]


class Signer:
    """MinHash band values of n-gram sets, and the last byte of each MinHash value."""

    def __init__(self, bands: int, rows: int) -> None:
        random = np.random.default_rng(7)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(0, 2**31, (bands * rows, 1), dtype=np.uint32) * 2 + 1
        self.shifts = random.integers(0, 2**32, (bands * rows, 1), dtype=np.uint32)

    def __call__(self, grams: np.ndarray) -> tuple[np.ndarray, bytes]:
        folded = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(self.bands * self.rows, 2**32 - 1, np.uint32)
        for i in range(0, len(folded), 4096):
            np.minimum(least, (self.factors * folded[i : i + 4096] + self.shifts).min(axis=1), out=least)
        total = np.arange(1, self.bands + 1, dtype=np.uint64)
        for column in least.reshape(self.bands, self.rows).T:
            total = mixed(total * WORD_STEP + column)
        return total.view(np.int64), least.astype(np.uint8).tobytes()


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, the key of its n-gram set (null without words), its band values and marks."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, rows)
        for batch in slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), size)
            keys = [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
            signed = [signer(s) if len(s) else (None, None) for s in sets]
            columns = [
                batch.column("doc_id"),
                pa.array(keys, pa.binary()),
                pa.array([values for values, _ in signed], pa.list_(pa.int64())),
                pa.array([marks for _, marks in signed], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "bands", "marks"])

    return docs.mapInArrow(sign, "doc_id long, set_key binary, bands array<long>, marks binary")


def alike(nodes: np.ndarray, marks: np.ndarray, least: int) -> np.ndarray:
    """For each node the first node that it is connected with by steps between rows of ``least`` equal marks or more."""
    first, left = nodes.copy(), np.arange(len(nodes))
    while len(left):
        start, left = left[0], left[1:]
        front = [start]
        while front and len(left):
            near = (marks[left] == marks[front.pop()]).sum(axis=1) >= least
            first[left[near]] = nodes[start]
            front += left[near].tolist()
            left = left[~near]
    return first


def _candidates(classes: DataFrame, least: int) -> DataFrame:
    """Links (a, b) that connect all classes which share a bucket and ``least`` marks."""
    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("node").alias("hub"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Copies with few changes meet in many bands; buckets of the same classes are one.
    buckets = buckets.where("n > 1").groupBy("hub", "n", "members").agg(F.min("band").alias("band"))
    shared = banded.join(buckets, "band").select("band", "node", "hub", "n").checkpoint()
    small = shared.where(F.col("n") <= BUCKET).join(classes.select("node", "marks"), "node").select("band", "node", "marks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def close() -> None:
            nodes = np.array([r[0] for r in rows])
            first = alike(nodes, np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), least)
            found.append((nodes[first != nodes], first[first != nodes]))

        def result() -> pa.RecordBatch:
            links = [np.concatenate(x) for x in zip(*found, strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])

        for batch in batches:
            for band, *row in zip(*(batch.column(c).to_pylist() for c in ("band", "node", "marks")), strict=True):
                if band != key:
                    if rows:
                        close()
                    key, rows = band, []
                rows.append(row)
            if found:
                yield result()
        if rows:
            close()
            yield result()

    close = small.repartition("band").sortWithinPartitions("band", "node").mapInArrow(compare, "a long, b long")
    large = shared.where((F.col("n") > BUCKET) & (F.col("node") != F.col("hub")))
    return close.unionByName(large.select(F.col("node").alias("a"), F.col("hub").alias("b")))


def compare_blocks(
    nodes: np.ndarray, copies: np.ndarray, second: np.ndarray, sets: list[np.ndarray], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Linked documents of each class, and the least class it is connected with here.

    If ``second`` marks some classes, only pairs with one end among them count.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begins = np.cumsum(sizes) - sizes
    present = np.zeros(ids.max() + 1, np.int32)
    linked = np.zeros((len(sets), len(sets)), bool)
    crossing = second.any() and not second.all()
    for i in range(len(sets)):
        own = ids[begins[i] : begins[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[ids[begins[i] :]], begins[i:] - begins[i])
        present[own] = 0
        linked[i, i:] = shared >= similarity * (sizes[i] + sizes[i:] - shared) - 1e-9
        if crossing:
            linked[i, i:] &= second[i:] != second[i]
    linked |= linked.T
    np.fill_diagonal(linked, False)
    roots, before = nodes.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
    return linked @ copies, roots


def _verify(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the classes of each task key; rows of a key must be adjacent."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def result() -> pa.RecordBatch:
            nodes, copies, own = (np.array(x) for x in list(zip(*rows, strict=True))[:3])
            sets = [np.frombuffer(r[3], np.uint64) for r in rows]
            links, roots = compare_blocks(nodes, copies, own != own.min(), sets, similarity)
            found = links > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(x[found]) for x in (nodes, roots, links)], ["node", "root", "links"]
            )

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("component", "i", "j", "node", "copies", "block", "grams")]
            for component, i, j, *row in zip(*columns, strict=True):
                if (component, i, j) != key:
                    if len(rows) > 1:
                        yield result()
                    key, rows = (component, i, j), []
                if not rows or rows[-1][0] != row[0]:  # rows that repeat an id are one document
                    rows.append(row)
        if len(rows) > 1:
            yield result()

    return members.mapInArrow(compare, "node long, root long, links long")


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ngram: int = NGRAM,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose n-gram sets have a Jaccard
    similarity of ``similarity`` or more with this one's; ``class_id`` is the
    least id among all documents that such links connect. Documents without
    words are alone. Ids are integers; rows that repeat an id count as copies
    of one document if their texts agree, and rows without an id are alone,
    with a null class.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    bands = band_count(similarity, recall)
    signed = _signatures(docs, ngram, bands, BAND_ROWS).checkpoint()
    classes = (
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    )
    groups = connected_components(_candidates(classes, least_agreement(similarity, bands * BAND_ROWS))).checkpoint()

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (
        groups.join(sizes, "component")
        .join(classes.select("node", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    )
    texts = docs.join(members, docs["doc_id"] == members["node"]).drop("doc_id")
    tasks = (
        _with_ngrams(texts, ngram)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j", "node", "copies", "grams")
    )
    verified = _verify(tasks, similarity).checkpoint()
    roots = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))

    named = (
        classes.select("set_key", "node", "copies")
        .join(roots, "node", "left")
        .join(links, "node", "left")
        .select(
            "set_key",
            F.coalesce("component", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    return found.join(named, "set_key", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _with_ngrams(texts: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by ``grams``, its n-gram hashes as bytes."""

    @F.arrow_udf("binary")
    def grams(column: pa.Array) -> pa.Array:
        found = []
        for batch in slices([pa.record_batch([column], ["t"])], "t"):
            found += [s.tobytes() for s in ngram_sets(batch.column("t"), size)]
        return pa.array(found, pa.binary())

    return texts.withColumn("grams", grams("text")).drop("text")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))

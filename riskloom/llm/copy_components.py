"""Groups of near copies by a chosen-path set similarity join.

A tree sorts documents by their least shingle hashes. Each node picks one or two
of the hash functions, and documents with the same least value under a picked one
go to the same child. Similar documents agree on most functions, so they likely
meet again in a child; others part. A node is compared exhaustively, on the full
shingle sets, as soon as that is little work. Independent trees are repeated until
pairs of the wanted similarity are missed by few or none.

Only the connected groups are wanted, not their pairs. So a first, flat tree links
what is plainly alike, and the others compare a document only with those that it is
not connected with yet: a node whose documents are all connected is done, however
large it is. Documents with equal shingle sets count as one throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrow_batches import slices
from riskloom.llm.components import connected_components
from riskloom.llm.stored_tables import stored
from riskloom.llm.text_arrays import WHITE_SPACE, WORD_STEP, TextBytes, mixed, windows
from riskloom.session import shared_folder

SHINGLE = 5
#: Documents are linked if their shingle sets share at least this many percent of their union.
PERCENT = 85
#: Least-hash functions; trees choose among them.
FUNCTIONS = 64
#: Trees after the flat one. Each finds about half of the linked pairs even at its lowest nodes, and 9 in 10 near the top.
TREES = 7
#: Nodes out of 1000 that pick two functions instead of one. Linked pairs then have 1.1 common children or more on average,
#: so that they do not die out further down.
TWO_IN_1000 = 300
#: Documents of a block; a node of this size is compared at once.
BLOCK = 1024
#: Levels after which a node that did not fall apart is compared as it is, block by block.
LEVELS = 24

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; fewer words are one run, and none give none.

    Words are parted by ASCII white space, and A-Z count as lower case.
    """
    table = TextBytes(texts)
    begin, end = table.spans(WHITE_SPACE[table.data])
    words, owner = table.hashes(begin, end, LOWER[table.data]), table.text_of(begin)
    counts = np.bincount(owner, minlength=len(texts))
    starts, runs = windows(words, owner, size)
    sets = np.split(runs, np.cumsum(np.bincount(owner[starts], minlength=len(texts)))[:-1])
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[i])[None]
        for word in words[first[i] : first[i] + counts[i]]:
            total = total * WORD_STEP + word
        sets[i] = mixed(total)
    return [np.unique(s) for s in sets]


def least_hashes(shingles: np.ndarray, functions: int = FUNCTIONS) -> np.ndarray:
    """The least value of each hash function over a set."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**31, (functions, 1), dtype=np.uint32) * 2 + 1
    shifts = random.integers(0, 2**32, (functions, 1), dtype=np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(functions, 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 8192):
        np.minimum(least, (factors * folded[i : i + 8192] + shifts).min(axis=1), out=least)
    return least.view(np.int32)


def _key(shingles: np.ndarray) -> bytes | None:
    """A key of a set; None if it is empty."""
    return hashlib.md5(shingles.tobytes()).digest() if len(shingles) else None


def _described(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, size and key of its shingle set, and the set's least hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            keys = [_key(s) for s in sets]
            least = [least_hashes(s) if len(s) else None for s in sets]
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(least, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_key", "least"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary, least array<int>")


def _children(rows: DataFrame) -> DataFrame:
    """One row per child that a document goes to from its ``place``; needs its ``least`` hashes."""

    def draw(number: int, values: int) -> Column:
        return F.pmod(F.xxhash64("place", F.lit(number)), F.lit(values)).cast("int")

    first = draw(1, FUNCTIONS)
    second = F.when(draw(2, 1000) < TWO_IN_1000, (first + 1 + draw(3, FUNCTIONS - 1)) % FUNCTIONS)
    picked = rows.withColumn("picked", F.explode(F.array_compact(F.array(first, second))))
    return picked.withColumn("place", F.xxhash64("place", "picked", F.get("least", F.col("picked")))).drop("picked")


def _flat_tree(classes: DataFrame) -> DataFrame:
    """Tasks (``place``, ``node``, ``known``, ``active``) of a tree with one level.

    A large node is cut into blocks at random. One of its documents joins every
    block, which connects what is alike across blocks as well.
    """
    level = _children(classes.select("node", "least", F.lit(0).cast("long").alias("place"))).select("place", "node")
    sizes = level.groupBy("place").agg(F.count("*").alias("n"), F.min("node").alias("hub")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    number = F.when(F.col("node") == F.col("hub"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    placed = level.join(sizes, "place").select("place", "node", F.explode(number).alias("block"))
    return placed.select(
        F.xxhash64("place", "block").alias("place"), "node", F.col("node").alias("known"), F.lit(True).alias("active")
    )


def _deep_trees(classes: DataFrame, trees: int) -> DataFrame:
    """Tasks of ``trees`` trees over ``classes(node, known, least)``, where ``known`` names what a node is connected with.

    In a tree node, ``active`` marks all documents but those of its largest connected
    part. Each pair that is not connected yet has an active end, so active documents
    are compared with all others, block by block if there are many.
    """
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long")))
    level = _children(classes.select("node", "known", "least", roots.alias("place"))).drop("least")
    kept = ["place", "node", "known"]
    tasks = None
    for depth in range(1, LEVELS + 1):
        parts = level.groupBy("place", "known").count()
        sizes = parts.groupBy("place").agg(F.sum("count").alias("n"), F.max(F.struct("count", "known")).alias("main"))
        sizes = sizes.withColumn("others", F.col("n") - F.col("main.count")).where("others > 0")
        open_nodes = stored(level.join(sizes.select("place", "n", "others", F.col("main.known").alias("main")), "place"))
        small = (F.col("n") * F.col("others") <= BLOCK * BLOCK) | F.lit(depth == LEVELS)
        ready = _blocks(open_nodes.where(small))
        tasks = ready if tasks is None else tasks.unionByName(ready)
        rest = open_nodes.where(~small).select(kept)
        if rest.isEmpty():
            break
        if depth == 1:  # most documents part at the first level; the hashes of the others go on with them
            rest = rest.join(classes.select("node", "least"), "node")
            kept.append("least")
        level = _children(rest)
    return tasks


def _blocks(nodes: DataFrame) -> DataFrame:
    """Deal each node's documents to tasks in which every active one meets all others once."""
    active = F.col("known") != F.col("main")
    rows, columns = F.ceil(F.col("others") / BLOCK), F.ceil(F.col("n") / BLOCK)
    own_row, own_column = F.pmod(F.xxhash64("node"), rows), F.pmod(F.xxhash64("node", F.lit(1)), columns)
    zero = F.lit(0).cast("long")
    across = F.transform(F.sequence(zero, columns - 1), lambda c: F.struct(own_row.alias("r"), c.alias("c"), F.lit(True).alias("active")))
    down = F.transform(F.sequence(zero, rows - 1), lambda r: F.struct(r.alias("r"), own_column.alias("c"), F.lit(False).alias("active")))
    down = F.filter(down, lambda x: ~active | (x["r"] != own_row))
    dealt = nodes.select("place", "node", "known", F.explode(F.when(active, F.concat(across, down)).otherwise(down)).alias("t"))
    return dealt.select(F.xxhash64("place", "t.r", "t.c").alias("place"), "node", "known", "t.active")


def link_sets(sets: list[np.ndarray], known: np.ndarray, active: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The least index that each set is connected with, by links that have an active end.

    Sets must come in order of size: then those of a fitting size are neighbours.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    lows = np.searchsorted(sizes * 100, sizes * percent)
    highs = np.searchsorted(sizes * percent, sizes * 100, side="right")
    present = np.zeros(ids.max() + 1, np.int32)
    roots = np.arange(len(sets))
    for i in np.flatnonzero(active):
        near = slice(lows[i], highs[i])
        open_to = (roots[near] != roots[i]) & (known[near] != known[i])
        if not open_to.any():
            continue
        own = ids[begins[i] : ends[i]]
        present[own] = 1
        shared = np.add.reduceat(present[ids[begins[lows[i]] : ends[highs[i] - 1]]], begins[near] - begins[lows[i]])
        present[own] = 0
        linked = open_to & (100 * shared >= percent * (sizes[near] + sizes[i] - shared))
        if linked.any():
            joined = np.unique(np.append(roots[near][linked], roots[i]))
            roots[np.isin(roots, joined)] = joined[0]
    return roots


def _links(tasks: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect what the full shingle sets of each task link.

    A class is fetched from ``docs`` by its first id. Other texts under the same id are told apart by their sets.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows = None, []

        def edges() -> pa.RecordBatch:
            rows.sort(key=lambda row: len(row[3]))
            nodes, known, active = (np.array(x) for x in list(zip(*rows, strict=True))[:3])
            roots = link_sets([r[3] for r in rows], known, active, percent)
            far = roots != np.arange(len(roots))
            return pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(nodes[roots[far]])], ["a", "b"])

        for batch in slices(batches, "text"):
            columns = [batch.column(c).to_pylist() for c in ("place", "set_key", "node", "known", "active")]
            for this, key, *row in zip(*columns, shingle_sets(batch.column("text"), size), strict=True):
                if this != place:
                    if len(rows) > 1:
                        yield edges()
                    place, rows = this, []
                if key == _key(row[3]):
                    rows.append(row)
        if len(rows) > 1:
            yield edges()

    named = tasks.join(classes.select("node", F.col("first_id").alias("doc_id"), "set_key"), "node")
    placed = named.join(docs, "doc_id").select("place", "set_key", "node", "known", "active", "text")
    return placed.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "a long, b long")


def near_copy_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SHINGLE,
    percent: int = PERCENT,
    trees: int = TREES,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs``.

    Documents are linked if their shingle sets share at least ``percent`` of their
    union. ``component_id`` is the least id that links lead to, and ``kept`` marks
    the document with that id. Null texts and texts without words have no shingles
    and are linked with nothing. Ids are integers; a row without one has neither a
    component nor links and is kept. Rows that repeat an id are judged one by one.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(_described(docs, size))
    named = described.where("set_key is not null and doc_id is not null")
    classes = named.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("least").alias("least"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()))

    flat = stored(_flat_tree(classes))
    links = stored(_links(flat, classes, docs, size, percent))
    known = connected_components(links)
    joined = classes.join(known, "node", "left").withColumn("known", F.coalesce("component", "node"))
    joined = stored(joined.select("node", "known", "least"))

    deep = stored(_deep_trees(joined, trees))
    more = stored(_links(deep, classes, docs, size, percent))
    groups = stored(classes.select("node", "set_key", "first_id").join(connected_components(links.union(more)), "node", "left"))
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = groups.join(least, "component").select("set_key", "component_id")
    found = described.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    return found.join(of_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document, and the one of each group that stays."""
    return near_copy_components(spark.read.parquet(f"{folder}/documents.parquet"))

"""Spelling variants of a corpus: each word's nearest well-known form, by a frequency-vector trie.

A word's letters fall into groups, and their counts form a vector. One inserted,
deleted or replaced letter changes it by at most one surplus and one deficit. So the
words near a given one lie in few branches of a trie that is arranged by successive
counts. Spark walks the top of the trie, level by level, for all words at once, until
what lies below a node fits in a task. There a depth-first search goes on with the
words that have not spent their surplus and deficit, and verifies the words it meets
at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stored_tables import stored

#: Words are runs of these characters. All of them are Latin-1, so a word has one byte per character there.
RUN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near one that occurs at least this many times as often.
TIMES = 10

#: Letters of each group in the order of the trie's levels; all other characters form the last group.
GROUPS = ["eé", "tz", "nq", "hx", "oj", "rk", "aà", "sv", "iw", "ly", "dp", "ub", "gc", "fm"]
#: Levels of the trie that Spark walks between two looks at the sizes below.
STEP = 3
#: Words below a node that one task searches.
SUBTREE = 100_000
#: Words that make a leaf; the search does not branch below it.
LEAF = 48
#: Searching words handled at once in a task.
SEARCHING = 50_000
#: Words of up to this many characters are verified many at a time.
WIDTH = 32
#: Characters of which two near words share the first or the last, as one edit can't touch both ends.
END = 3


def words_of(text: Column) -> Column:
    """Array of a text's runs of at least ``MIN_LENGTH`` letters, with A-Z as lower case; empty for a null text."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{RUN}{{{MIN_LENGTH},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_counts(words: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs in column ``words`` of all rows; short and rare ones are left out."""
    counted = words.select(F.explode("words").alias("word")).where(F.length("word") >= MIN_LENGTH)
    return counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_of_character() -> np.ndarray:
    """Trie level of each Latin-1 character's count."""
    group = np.full(256, len(GROUPS), np.uint8)
    for i, letters in enumerate(GROUPS):
        group[list(letters.encode("latin-1"))] = i
    return group


def count_vectors(words: list[bytes]) -> np.ndarray:
    """One row of group counts per Latin-1 word."""
    lengths = np.array([len(w) for w in words], np.int64)
    groups = group_of_character()[np.frombuffer(b"".join(words), np.uint8)]
    size = len(GROUPS) + 1
    flat = np.bincount(np.repeat(np.arange(len(words)), lengths) * size + groups, minlength=len(words) * size)
    return flat.reshape(len(words), size).astype(np.int32)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)  # the longest common beginning, by halving, as words may be very long
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


class WordTable:
    """Latin-1 words with their count vectors and, for verification, their characters from both ends."""

    def __init__(self, words: list[bytes]) -> None:
        self.words, self.vectors = words, count_vectors(words)
        self.lengths = np.array([len(w) for w in words], np.int32)
        # Only the beginning and the end of a long word fit; it is then verified on its own.
        rows = [w[:WIDTH].ljust(WIDTH, b"\0") for w in words], [w[: -WIDTH - 1 : -1].ljust(WIDTH, b"\0") for w in words]
        self.ahead, self.back = (np.frombuffer(b"".join(r), np.uint8).reshape(-1, WIDTH) for r in rows)
        powers = 256 ** np.arange(END, dtype=np.int32)
        self.first, self.last = (m[:, :END].astype(np.int32) @ powers for m in (self.ahead, self.back))


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def verified(a: WordTable, i: np.ndarray, b: WordTable, j: np.ndarray) -> np.ndarray:
    """Which pairs of words are exactly one edit apart: their common ends leave one character of the longer word."""
    longer, gap = np.maximum(a.lengths[i], b.lengths[j]), np.abs(a.lengths[i] - b.lengths[j])
    ends = _same(a.ahead[i], b.ahead[j]) + _same(a.back[i], b.back[j])
    near = (gap <= 1) & (ends >= longer - 1) & ((gap == 1) | (ends < longer))
    for k in np.flatnonzero((longer > WIDTH) & (gap <= 1)):
        near[k] = one_edit_apart(a.words[i[k]], b.words[j[k]])
    return near


class SubTrie:
    """The words below one node of the trie, searched depth first."""

    def __init__(self, words: list[bytes], counts: np.ndarray, level: int) -> None:
        vectors = count_vectors(words)[:, level:]
        order = np.lexsort(vectors.T[::-1]) if vectors.size else np.arange(len(words))
        self.table, self.counts, self.level = WordTable([words[i] for i in order]), counts[order], level
        self.place = np.empty(len(words), np.int64)  # in code-point order
        self.place[sorted(range(len(words)), key=self.table.words.__getitem__)] = np.arange(len(words))

    def search(self, words: list[bytes], surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of all near pairs: the searching word and the word below this node.

        ``surplus`` and ``deficit`` say what each searching word may still spend here.
        """
        seeking, table = WordTable(words), self.table
        vectors, depths, found = table.vectors, table.vectors.shape[1], [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        open_nodes = [(self.level, 0, len(table.words), np.arange(len(words)), surplus, deficit)]
        while open_nodes:
            depth, begin, end, who, more, less = open_nodes.pop()
            if end - begin <= LEAF or depth == depths:
                for low in range(begin, end, LEAF):
                    leaf = slice(low, min(low + LEAF, end))
                    alike = seeking.first[who, None] == table.first[leaf]
                    alike |= seeking.last[who, None] == table.last[leaf]
                    i, j = np.nonzero(alike)
                    i, j = who[i], j + low
                    near = verified(seeking, i, table, j)
                    found.append((i[near], j[near]))
                continue
            column = vectors[begin:end, depth]
            edges = [0, *(np.flatnonzero(np.diff(column)) + 1), end - begin]
            own = seeking.vectors[who, depth]
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                gap = column[low] - own
                left = np.flatnonzero((gap <= more) & (-gap <= less))
                if len(left):
                    gap = gap[left]
                    spent = more[left] - np.maximum(gap, 0), less[left] - np.maximum(-gap, 0)
                    open_nodes.append((depth + 1, begin + low, begin + high, who[left], *spent))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _vector(word: Column) -> Column:
    """The group counts of a word as an array, like ``count_vectors``."""
    counts = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    return F.array(*counts, F.length(F.translate(word, "".join(GROUPS), ""))).cast("array<int>")


def _walk(rows: DataFrame, level: int) -> DataFrame:
    """Follow every searching word through one level: with its own count, one more or one less, while it can pay."""
    count = F.get("vector", F.lit(level))

    def step(change: int, surplus: int, deficit: int) -> Column:
        left = (F.col("surplus") - surplus).alias("surplus"), (F.col("deficit") - deficit).alias("deficit")
        return F.struct((count + change).alias("count"), *left)

    steps = F.array(step(0, 0, 0), step(1, 1, 0), step(-1, 0, 1))
    fits = F.filter(steps, lambda s: (s["surplus"] >= 0) & (s["deficit"] >= 0) & (s["count"] >= 0))
    walked = rows.withColumn("step", F.explode(fits))
    return walked.withColumns(
        {"node": F.concat("node", F.array("step.count")), "surplus": F.col("step.surplus"), "deficit": F.col("step.deficit")}
    ).drop("step")


def _tasks(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each word lies (``task``, ``level``, ``word``, ``n``), and where it searches (with ``surplus`` and ``deficit``).

    A task is a node of the trie at ``level`` with at most ``SUBTREE`` words below it. Only at the
    bottom can a node hold more; its words are then dealt to several tasks, and all of them are searched.
    """
    bottom, none = len(GROUPS) + 1, F.array().cast("array<int>")
    lying = stored(words.withColumn("vector", _vector(F.col("word"))))
    searching = lying.select("word", "vector", none.alias("node"), F.lit(1).alias("surplus"), F.lit(1).alias("deficit"))
    lie, search, level = [], [], 0
    while True:
        last = min(level + STEP, bottom)
        for i in range(level, last):
            searching = _walk(searching, i)
        level = last
        lying = lying.withColumn("node", F.slice("vector", 1, level))
        sizes = stored(lying.groupBy("node").agg(F.count("*").alias("below")))
        here, there = lying.join(sizes, "node"), searching.join(sizes, "node")
        open_node = (F.col("below") > SUBTREE) & F.lit(level < bottom)
        parts = F.ceil(F.col("below") / SUBTREE)
        own_part, each_part = F.pmod(F.xxhash64("word"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
        task = F.xxhash64("node", "part").alias("task"), F.lit(level).alias("level")
        lie.append(here.where(~open_node).withColumn("part", own_part).select(*task, "word", "n"))
        search.append(there.where(~open_node).withColumn("part", each_part).select(*task, "word", "surplus", "deficit"))
        if sizes.where(open_node).isEmpty():
            return reduce(DataFrame.unionByName, lie), reduce(DataFrame.unionByName, search)
        lying = stored(here.where(open_node).select("word", "n", "vector"))
        searching = stored(there.where(open_node).select("word", "vector", "node", "surplus", "deficit"))


def _near_words(lie: DataFrame, search: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (count and word), one row per searching word and task with a near word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, trie, level, lying, seeking = None, None, 0, [], []

        def found() -> pa.RecordBatch:
            words = [w for w, _, _ in seeking]
            who, near = trie.search(words, *(np.array([s[i] for s in seeking]) for i in (1, 2)))
            order = np.lexsort((trie.place[near], -trie.counts[near], who))
            who, first, n_near = np.unique(who[order], return_index=True, return_counts=True)
            best = near[order][first]
            columns = [
                pa.array([words[i].decode("latin-1") for i in who], pa.string()),
                pa.array(n_near, pa.int64()),
                pa.array(trie.counts[best], pa.int64()),
                pa.array([trie.table.words[i].decode("latin-1") for i in best], pa.string()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "n", "near"])

        for batch in batches:  # the words that lie in a task come before those that search there
            columns = [batch.column(c).to_pylist() for c in ("task", "level", "word", "n", "surplus", "deficit")]
            for this, at, word, n, surplus, deficit in zip(*columns, strict=True):
                if this != task or len(seeking) >= SEARCHING:
                    if seeking and trie:
                        yield found()
                    seeking = []
                if this != task:
                    task, level, trie, lying = this, at, None, []
                if n is not None:
                    lying.append((word.encode("latin-1"), n))
                    continue
                if trie is None:
                    trie = SubTrie([w for w, _ in lying], np.array([n for _, n in lying], np.int64), level)
                seeking.append((word.encode("latin-1"), surplus, deficit))
        if seeking and trie:
            yield found()

    both = lie.unionByName(search, allowMissingColumns=True).repartition("task")
    both = both.sortWithinPartitions("task", F.col("n").isNull())
    return both.select("task", "level", "word", "n", "surplus", "deficit").mapInArrow(
        find, "word string, n_near long, n long, near string"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for ``forms(word, form)`` without circles.

    Each pass doubles the part of every chain that is done.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_forms(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per row of ``counts(word, n)``.

    Words are distinct and consist of six or more characters of ``RUN``. Two are near if exactly
    one character is inserted, deleted or replaced. A word's ``form`` is the most frequent
    word near it, the first in code-point order among equals, if that occurs at least
    ``times`` as often as the word; else null. ``root`` is where forms lead in the end.
    """
    counts = stored(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = _near_words(*_tasks(counts)).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    known = counts.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    well_known = F.col("form_n") >= times * F.col("n")
    judged = stored(
        known.select(
            "word",
            F.when(well_known, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(well_known, F.col("form_n")).alias("form_n"),
        )
    )
    rooted = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def with_typing_errors(docs: DataFrame, every: int = 31) -> DataFrame:
    """``words`` of each document, where one word in ``every`` has lost a letter.

    Which word and which letter follow from a checksum of the document's id and the
    word, so repeated runs give the same errors. A null id counts as empty.
    """

    def typed(word: Column) -> Column:
        drawn = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), word))
        at = (drawn % F.length(word)).cast("int")
        shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        return F.when(drawn % every == 0, shorter).otherwise(word)

    return docs.select(F.transform(words_of(F.col("text")), typed).alias("words"))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Well-known form of every word of the documents that occurs twice or more, typing errors included."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return spelling_forms(word_counts(with_typing_errors(docs)))

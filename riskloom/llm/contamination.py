"""Benchmark decontamination: which documents repeat passages of test items.

A window is a run of 13 words of an item, or all words of a shorter item. A
document that contains a window contains each of its shingles (runs of three
words), so it is enough to look for one: the window's rarest in the corpus. The
join on that shingle gives a place in the document; the window must fit there
between the document's ends, and its words are then compared one for one.

Everything runs as built-in expressions. The items' windows are broadcast in
parts of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_folder

WINDOW = 13
SHINGLE = 3
#: A document is contaminated if at least one in this many of its words lies in an occurrence of a window.
WORDS_PER_HIT = 20
#: Words of a text that one row answers for while shingles are looked up.
SEGMENT = 1024
#: Windows broadcast at once, about 20 MB. A larger benchmark is searched in several passes.
BROADCAST_WINDOWS = 200_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: Column) -> Column:
    """Words of a text with A-Z as lower case: runs of ASCII letters, digits and non-ASCII characters.

    The UTF-8 bytes are read as Latin-1, so that ``lower`` leaves other
    alphabets' capitals apart from their small letters; different words stay
    different. A null text has no words.
    """
    plain = F.lower(F.decode(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), "ISO-8859-1"))
    return F.array_remove(F.split(plain, NOT_WORD), "")


def _shingles(words: Column, size: int) -> Column:
    """A hash of the ``size`` words from each position on; the last ones are cut short."""
    return F.transform(words, lambda _, i: F.xxhash64(F.lit(size), *[F.get(words, i + k) for k in range(size)]))


def item_windows(items: DataFrame, window: int = WINDOW, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``item``, ``words`` of each distinct window, and ``size``, that of its shingles."""
    words = items.select(F.col(id_column).cast("string").alias("item"), folded_words(F.col(text_column)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        words.where((F.size("all") > 0) & F.col("item").isNotNull())
        .select("item", "all", F.explode(starts).alias("start"))
        .select("item", F.slice("all", F.col("start"), window).alias("words"))
        .distinct()
        .withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    )


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """Cut each document's ``words`` into segments, so that a row stays small however long its text is.

    A segment answers for ``SEGMENT`` words from ``base`` on. Its ``words`` begin at ``origin`` and
    reach a window further at both ends. ``total`` counts the document's words.
    """
    total = F.size("words")

    def segment(number: Column) -> Column:
        origin = F.greatest(number * SEGMENT - window, F.lit(0))
        return F.struct(
            (number * SEGMENT).alias("base"),
            origin.alias("origin"),
            F.slice(F.col("words"), origin + 1, (number + 1) * SEGMENT + window - origin).alias("words"),
        )

    numbers = F.sequence(F.lit(0), F.floor(F.greatest(total - 1, F.lit(0)) / SEGMENT).cast("int"))
    cut = docs.select(*[c for c in docs.columns if c != "words"], total.alias("total"), F.explode(F.transform(numbers, segment)).alias("s"))
    return cut.select("*", "s.*").drop("s")


def _positioned(segments: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per shingle of each document and its place ``at``; shingle 0, once per document, stands for the document itself."""
    own = F.col("base") - F.col("origin")
    itself = F.array(F.when(F.col("base") == 0, F.lit(0).cast("long")))
    places = F.posexplode(F.concat(itself, *[F.slice(_shingles(F.col("words"), size), own + 1, F.lit(SEGMENT)) for size in sizes]))
    found = segments.select("*", places.alias("number", "shingle"))
    count = F.greatest(F.least(F.col("total") - F.col("base"), F.lit(SEGMENT)), F.lit(1))
    at = F.when(F.col("number") == 0, -1).otherwise(F.col("base") + (F.col("number") - 1) % count)
    return found.withColumn("at", at).drop("number")


def _rarest_shingles(docs: DataFrame, windows: DataFrame, sizes: list[int], broadcast: bool) -> DataFrame:
    """Each window with its rarest shingle over all documents, and that shingle's place in the window."""
    own = reduce(
        lambda chosen, size: F.when(F.col("size") == size, _shingles(F.col("words"), size)).otherwise(chosen),
        sizes[1:],
        _shingles(F.col("words"), sizes[0]),
    )
    placed = windows.select("*", F.posexplode(F.slice(own, 1, F.size("words") - F.col("size") + 1)).alias("place", "shingle"))
    wanted = placed.select("shingle").distinct()
    found = _positioned(docs.select("total", "base", "origin", "words"), sizes).select("shingle")
    if not broadcast:
        found = found.groupBy("shingle").count()
    counts = found.join(F.broadcast(wanted) if broadcast else wanted, "shingle").groupBy("shingle")
    counts = counts.agg((F.count("*") if broadcast else F.sum("count")).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place"))
    chosen = placed.join(counts, "shingle", "left").groupBy("item", "words").agg(rarest.alias("rarest"))
    return chosen.select("item", F.array_join("words", " ").alias("window"), F.size("words").alias("length"), "rarest.*")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``, one row per row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    holds the ids, as sorted strings, of the test items whose windows occur.
    Null and empty texts have no words and no hits; repeated rows are judged
    one by one; other columns are not read. ``items`` has ``item_id`` and
    ``text``; rows without an id or words are skipped.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        folded_words(F.col(text_column)).alias("words"),
    )
    docs = _segments(docs, window)
    windows = item_windows(items, window).checkpoint()
    summary = windows.agg(F.count("*").alias("n"), F.collect_set("size").alias("sizes")).first()
    parts = max(1, -(-summary.n // BROADCAST_WINDOWS))
    sizes = sorted(summary.sizes, reverse=True) or [SHINGLE]
    keyed = _rarest_shingles(docs, windows, sizes, broadcast=parts == 1).checkpoint()
    this = keyed.select("shingle", "place", "window", "length", "item")
    stand_in = docs.sparkSession.range(1).selectExpr(
        "0L shingle", "0 place", "string(null) window", "0 length", "string(null) item"
    )
    places = _positioned(docs, sizes)
    stands = F.col("at") < 0
    inside = F.col("begin") - F.col("origin")
    hits = None
    for part in range(parts):
        chosen = this.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part) if parts > 1 else this
        chosen = chosen.union(stand_in) if part == 0 else chosen
        found = (
            places.join(F.broadcast(chosen), "shingle")
            .withColumn("begin", F.when(~stands, F.col("at") - F.col("place")))
            .where(
                F.when(stands, F.col("window").isNull()).otherwise(
                    (F.col("begin") >= 0)
                    & (F.col("begin") + F.col("length") <= F.col("total"))
                    & (F.array_join(F.slice("words", F.greatest(inside, F.lit(0)) + 1, F.col("length")), " ") == F.col("window"))
                )
            )
            .select(
                "row",
                "doc_id",
                F.when(stands, F.col("total")).alias("n_words"),
                F.when(~stands, F.struct("begin", (F.col("begin") + F.col("length")).alias("end"))).alias("span"),
                "item",
            )
        )
        hits = found if hits is None else hits.union(found)
    per_doc = hits.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda sofar, span: F.struct(
            (sofar["n"] + F.greatest(span["end"] - F.greatest(span["begin"], sofar["upto"]), F.lit(0))).alias("n"),
            F.greatest(sofar["upto"], span["end"]).alias("upto"),
        ),
        lambda sofar: sofar["n"].cast("long"),
    )
    judged = per_doc.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")
    return judged.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words found in every document, the items they come from, and whether they contaminate it."""
    found = find_contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")

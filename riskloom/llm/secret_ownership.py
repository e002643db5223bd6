"""Secret scan with corpus-wide ownership frequency.

Patterns find credential-like strings in whole texts. Each string's hash is
then counted over the corpus: in how many repositories, and of how many owners,
it occurs. A key that many owners carry is a copied example; one that stays
with few looks live. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import shared_folder

#: Kind, what a text must hold for the pattern to be worth running, pattern, group whose length counts,
#: least length. Matches are leftmost and do not overlap within a kind; those that are too short are
#: dropped without another try inside them. Runs of one character class are given their least length in
#: the pattern itself, which finds the same strings.
BASE_KINDS = [
    (
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]",
        r"(?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)",
        1,
        6,
    ),
    ("access", "AKIA", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}", 0, 24),
]
#: Credential formats that carry a mark of their own.
MARKED_KINDS = [
    ("github", "gh[pousr]_|github_pat_", "(?:gh[pousr]_|github_pat_)[A-Za-z0-9_]{20,}", 0, 24),
    ("slack", "xox[abeoprs]-", "xox[abeoprs]-[A-Za-z0-9-]{15,}", 0, 20),
    ("google", "AIza", "AIza[A-Za-z0-9_-]{35,}", 0, 39),
    ("payment", "[srp]k_(?:live|test)_", "[srp]k_(?:live|test)_[A-Za-z0-9]{16,}", 0, 24),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    ("private_key", "PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 28),
]
KINDS = BASE_KINDS + MARKED_KINDS
#: A string that at least so many owners carry is a copied example.
EXAMPLE_OWNERS = 3
REDACTED = "[secret]"


def _matches(text: Column, order: int, hint: str, pattern: str, group: int) -> Column:
    """All matches of one kind, each with its length and that of the text since the last one."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(
        whole.alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"),
    )
    found = F.transform(
        zipped,
        lambda m: F.struct(
            F.lit(order).alias("order"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("length"),
            m["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(hint), found).otherwise(F.array().cast("array<struct<order:int,gap:int,length:int,value:string>>"))


def secret_spans(
    docs: DataFrame, id_column: str, text_column: str, owner_column: str, repository_column: str
) -> DataFrame:
    """One row per secret, and one with a null ``kind`` per row of ``docs``.

    ``row`` numbers the rows of ``docs``; ``start`` and ``end`` are code
    points; ``secret`` is the string's SHA-256 hash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    alone = F.array(F.struct(F.lit(-1).alias("order"), F.lit(0).alias("gap"), F.lit(0).alias("length"), F.lit("").alias("value")))
    matches = [_matches(text, i, hint, pattern, group) for i, (_, hint, pattern, group, _) in enumerate(KINDS)]
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.col(owner_column).cast("string").alias("owner"),
        F.col(repository_column).cast("string").alias("repository"),
        F.col(text_column).alias("text"),
    ).select("row", "doc_id", "owner", "repository", F.posexplode(F.concat(alone, *matches)).alias("at", "match"))
    so_far = Window.partitionBy("row", "match.order").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(k[4]) for k in KINDS]), F.greatest(F.col("match.order") + 1, F.lit(1)))
    return (
        found.repartition("row")
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(so_far))
        .where((F.col("match.order") < 0) | (F.length("match.value") >= least))
        .select(
            "row",
            "doc_id",
            "owner",
            "repository",
            F.get(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("match.order")).alias("kind"),
            F.col("match.order").alias("order"),
            (F.col("end") - F.col("match.length")).alias("start"),
            "end",
            F.when(F.col("match.order") >= 0, F.sha2("match.value", 256)).alias("secret"),
        )
    )


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
) -> DataFrame:
    """``doc_id`` and ``secrets``, one row per row of ``docs``.

    ``secrets`` lists ``start``, ``order``, ``end``, ``kind``, ``owners``,
    ``repositories`` and ``live`` by place and then kind. A secret is live if
    fewer than ``EXAMPLE_OWNERS`` owners carry the same string; a null owner
    counts as none. Documents are repositories of their own where the table
    names no other. Null and empty texts have no secrets.
    """
    shared_folder(docs.sparkSession)
    spans = secret_spans(docs, id_column, text_column, owner_column, repository_column).checkpoint()
    carried = (
        spans.where("kind is not null")
        .groupBy("secret")
        .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    )
    listed = F.struct("start", "order", "end", "kind", "owners", "repositories", (F.col("owners") < EXAMPLE_OWNERS).alias("live"))
    # Documents' own rows have no secret; a key of their own spreads them over all tasks.
    keyed = spans.withColumn("secret", F.coalesce("secret", F.col("row").cast("string")))
    return (
        keyed.join(carried, "secret", "left")
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), listed))).alias("secrets"))
        .drop("row")
    )


def redacted(text: Column, spans: Column, mark: str = REDACTED) -> Column:
    """``text`` with each span of ``spans`` (sorted, ``start`` and ``end``) replaced; overlapping ones as one."""
    pieces = F.aggregate(
        spans,
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("upto")),
        lambda state, s: F.struct(
            F.when(
                s["start"] >= state["upto"],
                F.concat(
                    state["done"],
                    F.substring(text, (state["upto"] + 1).cast("int"), (s["start"] - state["upto"]).cast("int")),
                    F.lit(mark),
                ),
            )
            .otherwise(state["done"])
            .alias("done"),
            F.greatest(state["upto"], s["end"]).alias("upto"),
        ),
        lambda state: F.concat(state["done"], F.substring(text, (state["upto"] + 1).cast("int"), F.length(text))),
    )
    return F.when(F.size(spans) > 0, pieces).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places by kind, and how many look live."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = [k[0] for k in BASE_KINDS]
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda keep: F.size(F.filter("secrets", keep)).cast("long")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    return found.select(
        "doc_id",
        *[count(of_kind(kind)).alias(f"n_{kind}") for kind in base],
        F.sha2(F.array_join(F.transform(F.filter("secrets", lambda s: s["kind"].isin(base)), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )

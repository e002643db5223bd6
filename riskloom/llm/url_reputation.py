"""URL filter by empirical-Bayes host reputation.

Labelled pages say how often a host's pages are poor. Few hosts have many
labels, so each rate is shrunk towards that of the level above: a host towards
its registered domain, a domain towards its suffix, a suffix towards all pages.
The weight of each prior is fitted to how much the rates at that level really
differ. A host is blocked if even the low end of its posterior is a poor rate.
A host without labelled pages has the posterior of the nearest level with some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.stored_tables import stored

#: Blocked if the rate of poor pages exceeds this with a chance of about 95 %.
MAX_POOR_RATE = 0.3
BOUND = 1.645
#: Verdict, host and path beginning. A rule fits the host and its subdomains; the longest one wins.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Bounds of a prior's weight in labelled pages.
PRIOR_WEIGHT = (2.0, 200.0)
LEVELS = ["all", "suffix", "domain", "host"]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z as lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(begin),
            F.struct(F.lit(f"{name}{begin}").alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, begin in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fitting)


def _levels(host: Column) -> dict[str, Column]:
    """What a host belongs to: all hosts, its suffix (the last label) and its registered domain (the last two)."""
    return {"all": F.lit(""), "suffix": F.substring_index(host, ".", -1), "domain": F.substring_index(host, ".", -2)}


def level_reputations(outcomes: DataFrame) -> dict[str, DataFrame]:
    """For each of ``LEVELS``, a stored table of its labelled members: their names down to that level, ``rate`` and ``low``.

    ``rate`` is the posterior mean rate of poor pages, ``low`` its lower bound.
    Rows of ``outcomes(host, poor)`` with a null host or outcome are left out.
    Counts are summed before they are shuffled, so a host with a third of all
    pages is no burden.
    """
    hosts = outcomes.where("host is not null and poor is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("poor").cast("int")).alias("bad")
    )
    hosts = stored(hosts.withColumns(_levels(F.col("host"))))
    found = {}
    for i, level in enumerate(LEVELS):
        own = LEVELS[: i + 1]
        joined = hosts.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if i == 0:  # before any label, all rates are as likely
            joined = joined.withColumns({"prior": F.lit(0.5), "weight": F.lit(2.0)})
        else:
            above = found[LEVELS[i - 1]].select(LEVELS[i - 1], F.col("rate").alias("prior"))
            joined = joined.join(above, LEVELS[i - 1])
            joined = joined.withColumn("weight", F.coalesce(_prior_weight(joined).scalar(), F.lit(PRIOR_WEIGHT[1])))
        a = F.col("bad") + F.col("weight") * F.col("prior")
        b = F.col("n") - F.col("bad") + F.col("weight") * (1 - F.col("prior"))
        deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
        found[level] = stored(joined.select(*own, (a / (a + b)).alias("rate"), (a / (a + b) - BOUND * deviation).alias("low")))
    return found


def _prior_weight(joined: DataFrame) -> DataFrame:
    """The weight of ``prior`` by beta-binomial moments: how far rates differ beyond what chance gives."""
    spread = F.col("prior") * (1 - F.col("prior"))
    fit = joined.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread).alias("beyond"),
        F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("most"),
    )
    low, high = PRIOR_WEIGHT
    share = F.col("beyond") / F.nullif(F.col("most"), F.lit(0.0))
    return fit.select(F.when(share > 0, F.least(F.greatest(1 / share - 1, F.lit(low)), F.lit(high))).otherwise(high))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``suffix``, ``domain``, ``rate`` and ``low`` per labelled host of ``outcomes(host, poor)``."""
    return level_reputations(outcomes)["host"].select("host", "suffix", "domain", "rate", "low")


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``reputation`` per row of ``pages``.

    A fitting rule decides; else the host's reputation. Without labelled pages
    that is its domain's, else its suffix's, else that of all pages.
    ``outcomes`` has ``url`` and ``poor``. A null url, or one without ``://``,
    has an empty host and path, no reputation, and is allowed.
    """
    labelled = outcomes.select(F.nullif(url_host(F.col("url")), F.lit("")).alias("host"), "poor")
    placed = pages.select(
        F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    judged = placed.withColumns(_levels(F.col("host")))
    for level, known in level_reputations(labelled).items():
        judged = judged.join(known.select(level, F.struct("rate", "low").alias(f"by_{level}")), level, "left")
    nearest = F.coalesce(*[F.col(f"by_{level}") for level in reversed(LEVELS)])
    judged = judged.withColumns(
        {"known": F.when(F.col("host") != "", nearest), "match": matching_rule(F.col("host"), F.col("path"), rules)}
    )
    by_host = F.when(F.col("known.low") > MAX_POOR_RATE, "block").otherwise("allow")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"),
        F.col("known.rate").alias("reputation"),
    )


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``poor`` of the pages whose url ends in the number of a labelled document."""
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/?#]*/\w+/([0-9]{1,18})(?:[/.?#]|$)", 1)
    marked = pages.select("url", number.try_cast("long").alias("doc_id"))
    poor = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return marked.join(labels.select("doc_id", poor.alias("poor")), "doc_id").select("url", "poor")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page, by rule or by the reputation of its host."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, page_outcomes(pages, spark.read.parquet(f"{folder}/labels.parquet")))

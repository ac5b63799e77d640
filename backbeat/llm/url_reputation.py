"""URL filter: explicit rules first, then the reputation of the host.

Labelled outcomes of a host's pages are shrunk by empirical Bayes. A suffix is
drawn towards the overall rate of good pages, a registered domain towards its
suffix and a host towards its registered domain, each through a beta prior
whose strength is estimated from how much the children of that level differ.
A host is blocked only when the upper bound of its rate is still low, so hosts
with few labels get the benefit of the doubt.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backbeat.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Suffixes of two labels under which names are registered; others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths below ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Rules of the site list that apply before any reputation.
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, as written."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Text and verdict of the longest rule that fits; null when none does."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    ]
    none = F.lit(None).cast("struct<text:string,verdict:string>")
    return F.coalesce(*fits, none)


def _suffix(host: Column) -> Column:
    two = "|".join(s.replace(".", r"\.") for s in TWO_LABEL_SUFFIXES)
    return F.regexp_extract(host, rf"(?:^|\.)({two}|[^.]*)$", 1)


def _domain(host: Column) -> Column:
    two = "|".join(s.replace(".", r"\.") for s in TWO_LABEL_SUFFIXES)
    return F.regexp_extract(host, rf"([^.]*\.(?:{two})|[^.]*\.[^.]*|[^.]*)$", 1)


def _with_prior(level: DataFrame) -> DataFrame:
    """Add ``prior``, ``strength`` and the posterior ``mean`` of every row.

    The struct column ``above`` describes the parent. A child's prior is its
    parent's rate without the child's own labels, so no label counts twice. For
    a beta-binomial with intra-class correlation r, the scaled squared deviation
    of a child with n labels has the mean 1 + (n - 1) r. Solving for r over all
    children of the level gives the strength 1/r - 1 of the prior.
    """
    above = F.col("above")
    level = level.withColumn(
        "prior",
        (above["good"] - F.col("good") + above["strength"] * above["prior"])
        / (above["n"] - F.col("n") + above["strength"]),
    )
    spread = F.greatest(F.col("prior") * (1 - F.col("prior")), F.lit(1e-6))
    moments = level.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) / spread - 1),
        F.sum(F.col("n") - 1),
    ).first()
    r = min(max((moments[0] or 0.0) / max(moments[1] or 0, 1), 1e-3), 0.5)
    return level.withColumn("strength", F.lit(1 / r - 1)).withColumn(
        "mean", (F.col("good") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
    )


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Rate of good pages of every host in ``hosts`` (column ``host``).

    ``outcomes`` has one row per labelled page: ``host`` and ``good`` (0 or 1;
    rows with a null are ignored). Returns ``host``, ``labelled``, ``mean``,
    ``lower`` and ``upper``, the posterior mean and its bounds at ``z``
    standard deviations. Hosts without labels get their domain's or suffix's
    rate with the prior's uncertainty; with no labels at all the rate is 0.5.
    """
    counts = (
        outcomes.where("host is not null and good is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    )
    seen = hosts.where("host is not null").select("host").distinct()
    level = (
        seen.join(counts, "host", "full_outer")
        .select(
            "host",
            F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce("good", F.lit(0)).alias("good"),
            _domain(F.col("host")).alias("domain"),
            _suffix(F.col("host")).alias("suffix"),
        )
        .checkpoint()
    )
    total = level.agg(F.sum("good"), F.sum("n")).first()
    every = F.struct(
        F.lit(total[1] or 0).alias("n"),
        F.lit(total[0] or 0).alias("good"),
        F.lit(0.5).alias("prior"),
        F.lit(2.0).alias("strength"),
    )
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    parent = F.struct("n", "good", "prior", "strength").alias("above")
    suffixes = _with_prior(level.groupBy("suffix").agg(*sums).withColumn("above", every))
    domains = _with_prior(
        level.groupBy("suffix", "domain").agg(*sums).join(suffixes.select("suffix", parent), "suffix")
    )
    rated = _with_prior(level.join(domains.select("suffix", "domain", parent), ["suffix", "domain"]))
    total_strength = F.col("n") + F.col("strength")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (total_strength + 1))
    return rated.select(
        "host",
        F.col("n").alias("labelled"),
        "mean",
        F.greatest(F.col("mean") - z * deviation, F.lit(0.0)).alias("lower"),
        F.least(F.col("mean") + z * deviation, F.lit(1.0)).alias("upper"),
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: tuple[Rule, ...] = SITE_RULES,
    least_good: float = 0.5,
) -> DataFrame:
    """Judge every url of ``pages`` (``page_id``, ``url``; other columns are ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null when no rule fits),
    ``verdict`` (``allow`` or ``block``), and the host's ``mean`` and ``upper``
    rate of good pages. Without a fitting rule a page is blocked when its
    host's upper bound is below ``least_good``. Repeated rows are judged alike;
    a null url has an empty host.
    """
    judged = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = host_reputation(judged, outcomes)
    earned = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.join(by_host, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.text").alias("rule"),
        F.coalesce("fit.verdict", earned).alias("verdict"),
        "mean",
        "upper",
    )


def _letters(text: Column) -> Column:
    """Fingerprint of a text that ignores everything but letters."""
    return F.xxhash64(F.regexp_replace(text, r"\P{L}+", ""))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcomes of pages whose article is a labelled document.

    A page is good when the document has the quality label 1 and is not toxic.
    Pages and documents are matched by the letters of the article's paragraphs.
    """
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.col("quality") * (1 - F.coalesce("toxic", F.lit(0)))).alias("good")
    )
    known = (
        documents.where("text is not null")
        .select("doc_id", _letters(F.col("text")).alias("letters"))
        .join(labelled, "doc_id")
        .groupBy("letters")
        .agg(F.min("good").alias("good"))
    )
    article = F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1)
    body = F.regexp_replace(article, r"(?s)<h1>.*?</h1>|<[^>]*>|&[a-z]+;", "")
    return (
        pages.where("html is not null")
        .select(url_host(F.col("url")).alias("host"), _letters(body).alias("letters"))
        .join(known, "letters")
        .select("host", "good")
    )


def run_url_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table, learned from labelled documents."""
    pages, documents, labels = (
        spark.read.parquet(table_path(spark, root, name)) for name in ("pages", "documents", "labels")
    )
    return filter_urls(pages, page_outcomes(pages, documents, labels))

"""Allow or block URLs by host and path rules.

Every URL is expanded into the expressions a rule could have been written
for: each suffix of its host with each directory prefix of its path.  Rules and
expressions meet in an equi-join on the first 32 bits of a SHA-256 digest; the full
digest, then the rule's whole path, confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.sources.tables import read_table

PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rules of the page crawl: (host, path, action).
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def url_part(url: Column, group: int) -> Column:
    """1: the host after the first ``://``; 2: the path up to ``?`` or ``#``.  Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_table(spark: SparkSession, rules=PAGE_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, action string")


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block).  A rule fits
    its host and all subdomains when the URL's path starts with the rule's.  The
    longest rule wins; between equal rules, block.  ``rule`` is its host and path,
    null where none fits, and then the verdict is ``default``.  A null URL or one
    without ``://`` has an empty host and path and fits no rule.  Rules without a
    host or action are ignored; a null path fits every path.  Columns of ``urls``
    with the four added names are replaced; all others and repeated rows stay.
    """
    known = rules.where("host IS NOT NULL AND action IS NOT NULL").select(
        lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "action"
    ).withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), _directory(F.col("rule_path"))), 256))
    # Deeper prefixes than any rule has can't match, so they are never built.
    depth = known.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.max(F.length("rule_path") - F.length(F.translate("rule_path", "/", ""))).alias("slashes"),
    ).first()
    labels, slashes = depth["labels"] or 0, depth["slashes"] or 0

    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = urls.select(
        F.struct(*kept).alias("row"), lower_ascii(url_part(F.col(url), 1)).alias("host"), url_part(F.col(url), 2).alias("path")
    )
    suffixes = F.expr(
        f"transform(sequence(1, least({labels}, size(split(host, '[.]')))),"
        " n -> substring_index(host, '.', -n))"
    )
    directories = F.expr(
        f"transform(sequence(0, least({slashes}, length(path) - length(translate(path, '/', '')))),"
        " n -> if(n = 0, '', concat(substring_index(path, '/', n), '/')))"
    )
    fits = (
        rows.where("host != ''").select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("directory", F.explode(directories))
        .select("host", "path", F.sha2(F.concat("suffix", F.lit("\n"), "directory"), 256).alias("url_digest"))
        .join(known, F.substring("url_digest", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS))
        .where(F.col("url_digest") == F.col("digest"))
        .where(F.startswith("path", "rule_path"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), F.col("action"), F.col("rule"))).alias("best"))
    )
    return rows.join(fits, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL under the crawl's rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict", "url")

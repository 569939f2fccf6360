"""Allow or block URLs by rules on hosts and paths.

A rule names a host and the beginning of a path. It fits that host and all
its subdomains, where the URL's path starts with the rule's. The longest
fitting rule decides; of equally long ones that with the longer host, then a
block. URLs that no rule fits get the default verdict.

Each distinct URL is expanded into host suffixes joined with directories of its path,
``www.example.com/en/9`` for instance into ``com/``, ``example.com/en/`` and so on,
but only in those shapes (labels of the host, slashes of the path) that rules have.
The expressions meet the rules by the first eight digits of their SHA-256; the full
digests are then compared, and last the rest of the path. Rules deeper than ``DEPTH`` labels or
slashes are found by their first ``DEPTH``, so a URL never has more than about ``DEPTH`` squared expressions.

The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
A-Z lower-cased (a port or user name stays part of it); the path runs on to ``?``,
``#`` or the end. A URL that is NULL or has no ``://`` has neither, so no rule
fits it. Rules without a host fit nothing, a rule's NULL path fits every path, and repeated
rules count once. Repeated URLs are judged once and get the same answer; every
row and column of the table is kept. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import settle

DEPTH = 8
ALLOW, BLOCK = "allow", "block"
#: Host, path and verdict of each rule for crawled pages.
PAGE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def _expression(host: Column, path: Column, labels: Column, slashes: Column) -> Column:
    """The last ``labels`` labels of ``host`` and ``path`` up to its slash number ``slashes``."""
    suffix = F.call_function("substring_index", host, F.lit("."), -labels)
    folder = F.call_function("substring_index", path, F.lit("/"), slashes)
    return F.concat(suffix, F.lit(" "), F.when(slashes > 0, F.concat(folder, F.lit("/"))).otherwise(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = PAGE_RULES) -> DataFrame:
    """A short list of rules as a table: ``host``, ``path``, ``verdict``."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def indexed_rules(rules: DataFrame) -> DataFrame:
    """Rules with their shape and digests: ``rule_host``, ``rule_path``, ``verdict``, ``labels``, ``slashes``,
    ``short``, ``digest``."""
    plain = rules.where(F.length("host") > 0).select(
        _lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").distinct()
    shaped = plain.withColumn("labels", F.least(_labels(F.col("rule_host")), F.lit(DEPTH))) \
        .withColumn("slashes", F.least(_slashes(F.col("rule_path")), F.lit(DEPTH)))
    key = _expression(F.col("rule_host"), F.col("rule_path"), F.col("labels"), F.col("slashes"))
    return shaped.withColumn("digest", F.sha2(key, 256)).withColumn("short", F.substring("digest", 1, 8))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of every distinct URL that has one: ``url``, ``rule``, ``verdict``."""
    index = settle(indexed_rules(rules))
    shapes = index.select("labels", "slashes").distinct().collect()  # at most DEPTH * (DEPTH + 1) pairs
    if not shapes:
        return urls.select("url", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    parts = urls.select("url").where(F.col("url").isNotNull()).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    wanted = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["slashes"]).alias("slashes"))
                       for s in sorted(shapes)])
    expanded = parts.withColumn("host_labels", _labels(F.col("host"))).withColumn(
        "path_slashes", _slashes(F.col("path"))).select("url", "host", "path", F.explode(F.filter(
            wanted, lambda s: (s["labels"] <= F.col("host_labels")) & (s["slashes"] <= F.col("path_slashes"))
        )).alias("shape"))
    digests = expanded.select("url", "host", "path", F.sha2(_expression(
        F.col("host"), F.col("path"), F.col("shape.labels"), F.col("shape.slashes")), 256).alias("url_digest"))
    found = digests.withColumn("short", F.substring("url_digest", 1, 8)).join(index, "short").where(
        (F.col("url_digest") == F.col("digest"))
        & F.startswith(F.col("path"), F.col("rule_path"))
        & ((F.col("host") == F.col("rule_host")) | F.endswith(F.col("host"), F.concat(F.lit("."), "rule_host"))))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict"))
    return found.groupBy("url").agg(F.max_by(
        F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")).select("url", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of those names.

    Select the columns you need first: every row is joined to the answer for its URL.
    """
    url = F.col(f"`{url_col}`")
    # Written first, so that adaptive execution sees its size and can split a URL that many rows share.
    judged = settle(fitting_rules(pages.select(url.alias("url")), rules))
    kept = [F.col(f"`{c}`") for c in pages.columns if c == url_col or c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*kept).alias("row"), url.alias("url"))
    return rows.join(judged, "url", "left").select(
        "row.*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")

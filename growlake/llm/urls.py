"""Allow and block rules for web addresses.

A rule names a host and the start of a path. Every address is expanded into
the rules that could fit it (each suffix of its host at a dot, with each
start of its path that has the length of some rule's path). Expansions and
rules meet in an equi-join on a short hash prefix; the full digest then
confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_PREFIX = 8  # hex digits

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Return `key`, `host`, `path`, `rule` and `verdict` of every row of `pages`.

    `rules` has `host` (lower case), `path` and `verdict`. A rule fits its
    host and all subdomains where the path starts with the rule's; the
    longest one wins, and of equal ones the block rule. Rows that no rule
    fits, null or malformed addresses among them, have a null rule and the
    `default` verdict. Each distinct address is judged once however many
    rows share it; repeated rows stay, and other columns are left out.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"), F.length("path").alias("path_length"))
    rules = rules.groupBy("rule", "path_length").agg(F.max("ruling").alias("ruling"))
    lengths = sorted(row[0] for row in rules.select("path_length").distinct().collect())  # no more than the longest rule has characters
    rules = rules.withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))

    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>")
    wanted = (
        rows.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("start", F.explode(F.array_compact(starts)))
        .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("wanted"), F.length("start").alias("start_length"))
        .withColumn("prefix", F.substring("wanted", 1, HASH_PREFIX))
    )
    confirmed = (F.col("wanted") == F.col("digest")) & (F.col("start_length") == F.col("path_length"))
    judged = (
        wanted.join(rules, "prefix")
        .where(confirmed)
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "ruling", "rule")).alias("best"))
    )
    return rows.join(judged, ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", "best.rule", F.coalesce("best.ruling", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by the site rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)

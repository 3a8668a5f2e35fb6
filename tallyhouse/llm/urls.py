"""Allowing or blocking pages by rules on their host and path.

A rule names a host and the beginning of a path, and covers the host's
subdomains.  Every rule that could fit a URL is one of its (host suffix, path
prefix) pairs.  A blocked Bloom filter of the listed pairs, whose size is
fixed, drops nearly all pairs that are not listed; an exact join with the list
removes the rest.  The longest fitting rule decides, and a URL that is not
listed is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 64-bit blocks of the filter.  At most this many rows are broadcast.
FILTER_BLOCKS = 1 << 20

RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _in_filter(key: Column) -> tuple[Column, Column]:
    """The key's block and its bits there."""
    h = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for shift in (20, 28, 36, 44):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(63).cast("int")))
    return h.bitwiseAND(FILTER_BLOCKS - 1), bits


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct URL that a rule fits.

    rules: verdict, host, path.  Rules without a host fit nothing.  Of two
    equally long rules the one with the longer host decides, and a rule listed
    with both verdicts blocks.
    """
    listed = rules.where("host <> ''").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), F.length("host").alias("host_length"), "verdict",
        F.length(F.coalesce("path", F.lit(""))).alias("path_length"),
    ).groupBy("rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict"))
    block, bits = _in_filter(F.col("rule"))
    filled = listed.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits"))
    path_lengths = listed.agg(F.collect_set("path_length").alias("lengths"))
    lengths = path_lengths.first()["lengths"]
    keys = urls.select("url").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where(
        "host <> ''").select("url", "path", F.explode(F.expr(
            "transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', i - 1 - size(split(host, '[.]'))))")).alias("suffix"),
        ).select("url", "path", "suffix", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).where(
            "n <= length(path)").select("url", F.expr("concat(suffix, substring(path, 1, n))").alias("rule"))
    block, wanted = _in_filter(F.col("rule"))
    possible = keys.withColumn("block", block).withColumn("wanted", wanted).join(F.broadcast(filled), "block").where(
        F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted")).select("url", "rule")
    fits = possible.join(listed, "rule")
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def filter_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; only its URL is read."""
    judged = judge_urls(pages, rules)
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on the pages of a source folder under RULES."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_pages(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)

"""Judging URLs by a list of rules, with a blocked Bloom filter before the exact join.

A rule is a host and the start of a path.  It fits its host and all subdomains
if the URL's path starts with the rule's; the longest fitting rule wins.  Each
URL yields the keys that rules could have: its host's endings joined with its
path's beginnings, only in the shapes (labels, path length) that the list has.
A blocked Bloom filter of the listed keys discards nearly all of them in the
scan; the possible hits go to a hash join with the list, which removes false
positives.  The filter's size has an upper bound, so it can be sent to every
task; a longer list only means more false positives.

Defined results: a null URL, or one without ``://``, has an empty host and path
and fits no rule; URLs without a rule get the default verdict; of equal rules
the smallest verdict counts; repeated rows repeat their result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomseq.llm.bloom import bloom_filter, may_contain

def host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_test(listed: DataFrame, key: str):
    """A column function: whether a key may be in the column ``key`` of ``listed``."""
    table = bloom_filter(listed.select(F.xxhash64(key).alias("hash")), "hash")
    sent = listed.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def test(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(sent.value, hashes.to_numpy()))

    return lambda column: test(F.xxhash64(column))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict to ``pages``.

    ``rules`` has the columns host, path and verdict.
    """
    listed = (rules.select(F.concat(host(F.concat(F.lit("://"), "host")), F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
                           F.size(F.split("host", r"\.")).alias("labels"), F.length(F.coalesce("path", F.lit(""))).alias("chars"))
              .filter("rule is not null and verdict is not null"))
    shapes = [(r.labels, r.chars) for r in listed.select("labels", "chars").distinct().collect()]
    known = listed.groupBy("rule").agg(F.min("verdict").alias("verdict"))
    may_be_listed = listed_test(known, "rule")

    urls = pages.select(F.coalesce(url_column, F.lit("")).alias("_url")).distinct().select(
        "_url", host(F.col("_url")).alias("host"), path(F.col("_url")).alias("path"))
    keys = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
                   F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))
            for labels, chars in shapes]
    hits = (urls.select("_url", F.explode(F.array_compact(F.array(*keys))).alias("rule"))
            .filter(may_be_listed(F.col("rule"))).join(known, "rule")
            .groupBy("_url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("_hit"))
            if shapes else urls.select("_url", F.lit(None).cast("struct<n:int,rule:string,verdict:string>").alias("_hit")).limit(0))
    kept = pages.drop("host", "path", "rule", "verdict") if url_column not in ("host", "path", "rule", "verdict") else pages
    return (kept.withColumn("_of", F.coalesce(url_column, F.lit(""))).join(hits, F.col("_of") == F.col("_url"), "left")
            .select(*kept.columns, host(F.col("_of")).alias("host"), path(F.col("_of")).alias("path"),
                    F.col("_hit.rule").alias("rule"), F.coalesce("_hit.verdict", F.lit(default)).alias("verdict")))

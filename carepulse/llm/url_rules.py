"""URL allow and block rules by a sorted sweep over nested host intervals.

A host written backwards, ``net.example.www.``, starts with every domain it
belongs to. So the hosts below a domain are one interval of the sorted keys,
and the intervals of two rules are nested or apart. The sweep goes through
rule boundaries and URLs in key order. Each boundary carries the stack of
rules that are active from there on, and a URL takes the stack of the boundary
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from last to first, each closed by a dot: ``net.example.`` for ``example.net``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, ``host/path``) pairs: rule, host, path, verdict."""
    rows = [(rule, rule.partition("/")[0].lower(), "/" + rule.partition("/")[2], verdict) for verdict, rule in rules]
    return spark.createDataFrame(rows, "rule string, host string, path string, verdict string")


def boundaries(rules: DataFrame) -> DataFrame:
    """Where an interval opens or closes, with the stack of rules active from there on.

    The rules around a host are those of the domains it belongs to, found by
    joining the host's own ends with the rule hosts. The innermost come first.
    """
    stacked = rules.select("host", F.struct((-F.length("host")).alias("depth"), (-F.length("path")).alias("reach"),
                                            "path", "rule", "verdict").alias("entry"))
    by_host = stacked.groupBy("host").agg(F.collect_set("entry").alias("own"))
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    around = (by_host.select("host", F.explode(ends).alias("domain"))
              .join(by_host.select(F.col("host").alias("domain"), "own"), "domain")
              .groupBy("host").agg(
                  F.sort_array(F.flatten(F.collect_list("own"))).alias("inside"),
                  F.sort_array(F.flatten(F.collect_list(F.when(F.col("domain") != F.col("host"), F.col("own")))))
                  .alias("outside")))
    key = host_key(F.col("host"))
    opened = around.select(key.alias("key"), F.col("inside").alias("stack"))
    # "/" follows "." in code-point order, so this key comes right after all keys that start with the host's.
    closed = around.select(F.regexp_replace(key, r"\.$", "/").alias("key"), F.col("outside").alias("stack"))
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", shards: int | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict of every URL; the innermost host and then the longest path win.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. A URL without a rule gets ``default``. Null URLs and those
    without ``://`` have an empty host and path. Repeated rows are judged each.

    Pages go to ``shards`` at random, and every shard sweeps all rule
    boundaries. So no host, however common, weighs on one task. The rule list
    is copied once per shard (by default one per shuffle partition), which
    suits lists far shorter than the pages of a shard.

    Returns page_id, host, path, rule, verdict.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    keyed = urls.select("page_id", "host", "path", host_key(F.col("host")).alias("key"), F.lit(1).alias("kind"),
                        F.pmod(F.xxhash64("page_id", "path"), F.lit(shards)).alias("shard"))
    swept = (boundaries(rules).withColumn("kind", F.lit(0))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    sweep = Window.partitionBy("shard").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    active = (keyed.unionByName(swept, allowMissingColumns=True)
              .withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1"))
    hit = F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return (active.withColumn("hit", hit)
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))

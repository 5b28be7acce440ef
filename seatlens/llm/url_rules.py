"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host and the beginning of a path, such as ``example.com/en/``; it fits that host
and all its subdomains. With the labels of a host in reverse (``com.example.``), a host and its
subdomains are one interval of the sorted keys, and the intervals of two rules are nested or
disjoint. One sorted sweep over the hosts therefore finds the rules of every host: it carries a stack
of the rules whose intervals are open. Sorted keys are cut into ranges, one per task; what is open
where a range begins is carried over from the ranges before it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatlens.session import written

#: host, path, verdict
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty without ``://`` or for NULL."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: subdomains sort right behind their parent."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def interval_end(key: Column) -> Column:
    """The first key behind all subdomains of a key: ``/`` follows ``.`` in ASCII."""
    return F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each host with rules: its key, the rules open from there on, and those open outside it."""
    own = rules.groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_set(F.struct(F.concat("host", "path").alias("rule"), "path", "verdict")).alias("own")
    )
    labels = F.split(F.col("key"), r"\.")
    outer = own.select("key", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n")).select(
        F.col("key").alias("inner"), F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("n")), "."), F.lit(".")).alias("key")
    )
    stack = F.flatten(F.collect_list("own"))
    outside = F.flatten(F.collect_list(F.when(F.col("key") != F.col("inner"), F.col("own"))))
    return outer.join(own, "key").groupBy("inner").agg(stack.alias("stack"), outside.alias("outside"))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each row of hosts (column ``key``): the rules whose hosts fit it, as array ``stack``."""
    stacks = rule_stacks(rules)
    events = (
        stacks.select(F.col("inner").alias("key"), F.lit(0).alias("is_host"), "stack")
        .unionByName(stacks.select(interval_end(F.col("inner")).alias("key"), F.lit(0).alias("is_host"), F.col("outside").alias("stack")))
        .unionByName(hosts.select("key", F.lit(1).alias("is_host")), allowMissingColumns=True)
    )
    ranges = written(events.repartitionByRange("key", "is_host").withColumn("range", F.spark_partition_id()), "url-rules")
    ends = ranges.groupBy("range").agg(
        F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack")
    )
    # One row per range, so one task is enough.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("range", F.last("stack", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", "is_host").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
        .where("is_host = 1")
        .join(carried, "range")
        .select("key", F.coalesce("stack", "carried").alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for the url of each page.

    pages: page_id and url; other columns are ignored. rules: host, path, verdict (``allow`` or
    ``block``). Returns page_id, host, path, rule, verdict, one row per row of pages. Of the rules that
    fit, the longest text decides; of equal rules, ``block``. Without one, rule is NULL and the
    verdict is `default`. A NULL url has an empty host and path, which no rule fits. The rules
    of one host and its parent domains are held in one row.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule["path"]))
    longest = F.array_max(F.transform(fitting, lambda rule: F.struct(F.length(rule["rule"]), rule["rule"], rule["verdict"].alias("verdict"))))
    return (
        urls.join(open_rules(urls.select("key").distinct(), rules), "key", "left")
        .withColumn("best", longest)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of PAGE_RULES for all crawled pages."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)

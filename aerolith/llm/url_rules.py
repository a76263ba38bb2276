"""Allow and block URLs by rules for hosts and paths, in DataFrame functions only.

A rule names a host and the start of a path, and fits the host and all its subdomains.  With the host's parts reversed, such a
rule is the start of the URL's key, so the keys it fits lie side by side in sorted order and rules lie
within each other or apart.  One sorted pass over rules and URLs then finds the rules of each URL: every rule brings the
stack of the rules around it, a URL sees the stack of the last rule before it, and the innermost one that still fits counts.

URLs are dealt out evenly by a hash, whatever their hosts, and every share gets all rules.  Shares grow with the
number of rules, so rules and URLs together stay in proportion to the input.

Rows: a NULL URL, or one without ``://``, has an empty host and path; a URL that no rule fits gets the default verdict.  Repeated
rows each get a row.  Rules without a host are left out, a NULL path is an empty one, and of rules that repeat host and path
the last verdict by name counts.  Other columns are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.common import written

#: URLs that are sorted together, unless there are more rules.
SHARE = 200_000


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path)."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _small(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in small letters, and path of a URL."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return _small(F.regexp_extract(rest, r"^[^/?#]*+", 0)), F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path as one text; hosts hold no slash, so it ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """``depth`` (parts of its host), ``key`` and ``stack`` of every rule: the rules whose keys start its own, itself last."""
    rules = (rules.where("host IS NOT NULL").select(_small(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("labels", _labels(F.col("host"))).withColumn("key", _key(F.col("labels"), F.col("path"))))
    host_end = F.length("key") - F.length("path")
    starts = rules.select(F.size("labels").alias("depth"), "key", F.explode(F.sequence(host_end, F.length("key"))).alias("n"))
    starts = starts.select("depth", F.col("key").alias("of"), F.substring("key", F.lit(1), F.col("n")).alias("key"))
    rule = F.struct(F.length("key").alias("n"), "key", F.concat("host", "path").alias("rule"), "verdict")
    around = starts.join(rules.select("key", rule.alias("outer")), "key").groupBy("depth", "of").agg(
        F.sort_array(F.collect_list("outer")).alias("stack"))
    return around.select("depth", F.col("of").alias("key"), "stack")


def _innermost(stack: Column, key: Column) -> Column:
    """The last rule of a stack that still fits a URL's key; NULL if none does."""
    return F.try_element_at(F.filter(stack, lambda rule: F.startswith(key, rule["key"])), F.lit(-1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  The longest rule that fits decides (of two equally long ones that with
    the longer host); ``rule`` is its host and path, or NULL.
    """
    host, path = url_parts(F.col("url"))
    stacks = written(rule_stacks(rules), "rule-stacks")
    depths = [r.depth for r in stacks.select("depth").distinct().orderBy("depth").collect()]  # at most the parts a host can have
    shares = -(-pages.count() // max(SHARE, stacks.count())) or 1
    urls = (pages.select("page_id", "url", F.pmod(F.xxhash64("page_id", "url"), F.lit(shares)).alias("part"))
            .select("page_id", "part", host.alias("host"), path.alias("path")).withColumn("labels", _labels(F.col("host"))))
    keys = {f"key_{d}": F.when(F.size("labels") >= d, _key(F.slice("labels", 1, d), F.col("path"))) for d in depths}
    events = urls.withColumns(keys).withColumn("is_url", F.lit(True)).drop("labels").unionByName(
        stacks.select("depth", "stack", *[F.col("key").alias(k) for k in keys], F.lit(False).alias("is_url"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("part")), allowMissingColumns=True)
    found = []
    for d in depths:
        key = F.col(f"key_{d}")
        passed = Window.partitionBy("part").orderBy(key, "is_url").rowsBetween(Window.unboundedPreceding, 0)
        last = F.last(F.when(F.col("depth") == d, F.col("stack")), ignorenulls=True).over(passed)
        events = events.withColumn(f"stack_{d}", last)
        inner = _innermost(F.col(f"stack_{d}"), key)
        found.append(F.when(inner.isNotNull(), F.struct(F.length(inner["rule"]).alias("n"), F.lit(d).alias("depth"),
                                                        inner["rule"].alias("rule"), inner["verdict"].alias("verdict"))))
    best = F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<rule string, verdict string>")
    return (events.where("is_url").withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))

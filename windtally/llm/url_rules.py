"""Allow and block rules for hosts and paths, matched by a sort-merge range join.

A rule names a host and a path prefix, and fits that host and its subdomains. Hosts are written
with their labels reversed, so a rule and all urls it fits share a key prefix: the rule is an
interval of keys. Keys and rules are sorted together, and a sweep over them keeps a stack of the
nested rules that are open at each key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFTER_ALL = "\U0010ffff"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case.

    Empty for a null url or one without ://.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def key_of(labels: Column, path: Column) -> Column:
    """Reversed labels, a slash, and the path. No host holds a slash, so keys are unambiguous."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path)


def open_rules(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """`key`, `rule_key`: for each distinct key the longest rule key that is a prefix of it.

    The keys are cut into ranges. A rule goes to every range its interval meets, and each range
    is swept in order by one task, which holds no more than the rules open at a key.
    """
    distinct = keys.select("key").distinct()
    # One boundary per partition, from the samples that the range partitioner takes itself.
    bounds = sorted(r[0] for r in distinct.repartitionByRange("key")
                    .groupBy(F.spark_partition_id()).agg(F.min("key")).collect())[1:]
    cuts = F.array(*[F.lit(b) for b in bounds]).cast("array<string>")

    def place(key: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c <= key))

    ranged = distinct.select(place(F.col("key")).alias("range"), "key",
                             F.lit(1).alias("is_url"))
    spread = rules.select("key").distinct().select(
        F.explode(F.sequence(place(F.col("key")),
                             place(F.concat("key", F.lit(AFTER_ALL))))).alias("range"),
        "key", F.lit(0).alias("is_url"))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[str] = []
        at = None
        for batch in batches:
            found = []
            for part, key, is_url in zip(batch["range"], batch["key"], batch["is_url"]):
                if part != at:
                    stack, at = [], part
                while stack and not key.startswith(stack[-1]):
                    stack.pop()
                if not is_url:
                    stack.append(key)
                elif stack:
                    found.append((key, stack[-1]))
            yield pd.DataFrame(found, columns=["key", "rule_key"])

    return (ranged.unionByName(spread)
            .repartition(len(bounds) + 1, "range").sortWithinPartitions("range", "key", "is_url")
            .mapInPandas(sweep, "key string, rule_key string"))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, `rule`, `verdict`.

    `pages` has page_id and url, `rules` has host, path and verdict; other columns are ignored.
    Of several rules that fit, that of the longest host wins, then the longest path. A rule given
    twice with different verdicts blocks. A page that no rule fits, or whose url is null, has a
    null rule and the verdict `otherwise`. Each distinct host and path is judged once, so a host
    with a large part of the pages costs one row here and is joined back by Spark.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    # One key for the host and one for each domain above it.
    keys = (parsed.select("host", "path").distinct()
            .select("host", "path", labels.alias("labels"),
                    F.explode(F.sequence(F.lit(1), F.size(labels))).alias("depth"))
            .select("host", "path", "depth", key_of(F.slice(
                "labels", F.size("labels") - F.col("depth") + 1, F.col("depth")),
                F.col("path")).alias("key")))
    keyed_rules = (rules.select(
        key_of(F.split("host", r"\."), F.coalesce("path", F.lit(""))).alias("key"),
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict")
        .where("key is not null").groupBy("key")
        .agg(F.max_by(F.struct("rule", "verdict"), F.col("verdict")).alias("rule")))
    best = (keys.join(open_rules(keys, keyed_rules), "key")
            .groupBy("host", "path").agg(F.max_by("rule_key", "depth").alias("rule_key"))
            .join(keyed_rules.withColumnRenamed("key", "rule_key"), "rule_key"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("rule.rule").alias("rule"),
        F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"))

"""Allow and block rules for web addresses, matched by a sort-merge range join.

A rule names a host and the start of a path; it fits the host and all its subdomains. Written with
its host reversed (``com.example/en/``), each rule is an interval of all keys that start with it, and the
intervals are nested or apart. A sweep over the sorted keys keeps the rules that are open at each place on a
stack, whose top is the longest rule of that host for the addresses that follow. Rules and addresses are
sorted together in ranges of about equal size, so neither side is broadcast and a host that holds most
addresses spreads over many tasks.

Everything is a DataFrame operation; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.sources.tables import materialise

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case, and then up to
    ``?``, ``#`` or the end. Both are empty for null and for text without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.char_length(url))).otherwise("")
    address = F.regexp_extract(rest, "^[^?#]*", 0)
    host = F.regexp_extract(address, "^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substring(address, F.char_length(host) + 1, F.char_length(address))


def _key(host: Column, path: Column) -> Column:
    """Reversed host, ``#`` and path as bytes; ``#`` occurs in neither part of an address."""
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit("#"), path).cast("binary")


def stack_tops(rules: DataFrame) -> DataFrame:
    """Where the longest open rule of a host changes along the sorted keys: (key, top), top null for none.

    Takes rules as (host, path, verdict). Each rule opens at its key and closes after the last key that
    starts with it. How many rules are open tells the level of the stack; when one closes, the rule that
    was last put on the level below is the top again.
    """
    rule = F.struct(F.char_length(F.concat("host", "path")).alias("length"), "host", "path", "verdict")
    keyed = rules.select("host", _key(F.col("host"), F.col("path")).alias("key"), rule.alias("rule"))
    after = F.concat("key", F.lit(bytearray(b"\xff")))  # no UTF-8 text holds this byte
    edges = keyed.select("host", F.explode(F.array(
        F.struct(F.col("key").alias("key"), F.lit(1).alias("opens"), F.col("rule").alias("rule")),
        F.struct(after.alias("key"), F.lit(-1).alias("opens"), F.lit(None).cast(keyed.schema["rule"].dataType).alias("rule"))
    )).alias("edge")).select("host", "edge.*")
    levels = edges.withColumn("level", F.sum("opens").over(Window.partitionBy("host").orderBy("key")))
    top = F.last("rule", ignorenulls=True).over(Window.partitionBy("host", "level").orderBy("key"))
    return levels.select("key", F.when(F.col("level") > 0, top).alias("top"))


def judge_addresses(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address, for different addresses (host, path) that any rule fits."""
    known = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels) + 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    points = addresses.select(F.struct("host", "path").alias("address"), F.explode(suffixes).alias("host"))
    points = points.join(known, "host", "left_semi").select(_key(F.col("host"), F.col("address.path")).alias("key"), "address")

    tops = stack_tops(rules)
    both = tops.select("key", F.lit(None).cast(points.schema["address"].dataType).alias("address"), F.struct("top").alias("opened"))
    both = both.unionByName(points.withColumn("opened", F.lit(None).cast(both.schema["opened"].dataType)))
    order = ["key", F.col("address").asc_nulls_first()]
    swept = materialise(both.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "url-rules")

    # The rule open at the start of a range is the last one that any range before it left open.
    left = swept.where("opened IS NOT NULL").groupBy("range").agg(F.max_by("opened", "key").alias("left"))
    ranges = swept.select("range").distinct().join(left, "range", "left")
    before = F.last("left", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("range", before.alias("before"))
    latest = F.last("opened", ignorenulls=True).over(Window.partitionBy("range").orderBy(*order))
    found = swept.withColumn("latest", latest).where("address IS NOT NULL").join(ranges, "range")
    rule = F.coalesce("latest", "before").getField("top")
    return (found.select("address", rule.alias("rule")).where("rule IS NOT NULL")
            .groupBy("address").agg(F.max("rule").alias("rule")).select("address.*", "rule"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Judge the url of every page by the longest rule that fits it.

    Takes pages with url, and rules as (host, path, verdict). A rule fits its host and all subdomains if
    the url's path starts with the rule's, which may be empty; an empty host fits every url. The longest
    text of host and path wins, then the later host and path in the alphabet; of equal rules, the one that
    blocks. Rules with a null and repeated rules count for nothing.

    Adds host, path, rule (host and path of the one that won, or null) and verdict, which is ``default``
    where no rule fits; columns of these names are replaced, all others and all rows stay.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                         host.alias("host"), path.alias("path"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(
        F.max("verdict").alias("verdict"))
    judged = judge_addresses(pages.select("host", "path").distinct(), rules)
    named = F.concat("rule.host", "rule.path")
    return pages.join(judged, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in pages.columns], named.alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))

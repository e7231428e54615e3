"""Connected components of a link table, and groups split so that their members still meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.sources.tables import materialise


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked id: columns ``id`` and ``component``, its smallest id.

    Takes columns ``a`` and ``b``. Each turn hangs the larger neighbours of every id, then the
    smaller ones, onto the smallest neighbour, until every component is a star around its smallest
    id. Links stay distributed throughout; a turn costs as much as the links there are.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .filter("hi > lo").distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        larger = both.join(least, "hi").filter("lo > hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()
        root = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        hung = larger.join(root, "hi")
        edges = materialise(hung.filter("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                     .unionAll(root.select("hi", F.col("root").alias("lo"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionAll(roots)


def deal(rows: DataFrame, group: str, member: str, block: int, parts: int) -> DataFrame:
    """Add ``cell``, so that any two members of a group meet in at least one cell, and ``part``, a set of cells.

    A group of up to ``block`` rows is one cell, and these cells share ``parts`` parts. Larger groups are
    split into blocks, and every two blocks share a cell, so no cell holds much more than two blocks.
    Such a cell is a part of its own: their number grows faster than the group, their size does not.
    """
    large = rows.groupBy(group).count().filter(F.col("count") > block).select(
        group, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    split = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    split = split.withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
    return met.withColumn("part", F.when(F.col("blocks") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(parts)))).drop(
        "blocks", "own", "other")


def meet(members: DataFrame, guests: DataFrame, block: int, parts: int) -> DataFrame:
    """Cells in which every guest of a group meets all members of it: id, ``cell``, and ``part``, a set of cells.

    Both tables have id and ``together``, the group; guests are some of the members. A group of up to
    ``block`` rows is one cell, and these cells share ``parts`` parts. The members of a larger group stand in
    blocks, each visited by all guests, in turns of about ``block`` of them. So a member travels once for each
    turn, and only guests travel to every block.
    """
    def sized(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("together").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    sizes = sized(members, "blocks").filter("blocks > 1").join(sized(guests, "turns"), "together", "left")

    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("id", "together").join(sizes, "together", "left").fillna(1, ["blocks", "turns"]).withColumn(
            "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    at_home = placed(members).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumnRenamed("own", "at")
    visits = (placed(guests).withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int"))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("at != own").drop("own"))
    cell = F.xxhash64("together", "at", "turn")
    return at_home.unionByName(visits).select(
        "id", cell.alias("cell"), F.when(F.col("blocks") > 1, cell).otherwise(F.pmod(cell, F.lit(parts))).alias("part"))


def outside_largest(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members (id, together) that ``found`` (id, component) leaves outside the largest component of their group."""
    placed = members.join(found, "id", "left").select("id", "together", F.coalesce("component", "id").alias("component"))
    largest = (placed.groupBy("together", "component").count().groupBy("together")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    return placed.join(largest, "together").filter("component != largest").select("id", "together")

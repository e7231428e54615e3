"""Copies are found exactly, and rows without copies stay in the task that has read them."""

import pytest
from pyspark.sql import functions as F

from cardiolens.functions import copies
from cardiolens.operators.cleaning import drop_duplicates

NAN = float("nan")


@pytest.fixture
def table(spark, tmp_path):
    rows = [(i, "x", 0.5) for i in range(50)] + [(7, "x", 0.5)] * 2 + [(None, "a", NAN)] * 3 + [(None, None, None)] * 2 + [(1, "X", 0.5)]
    spark.createDataFrame(rows, "id long, v string, d double").repartition(3).write.parquet(str(tmp_path / "t"))
    return spark.read.parquet(str(tmp_path / "t"))


@pytest.mark.parametrize("limit", [4_000_000, 1])
def test_counts_equal_grouping(table, monkeypatch, limit):
    monkeypatch.setattr(copies, "REPEATED_HASHES", limit)
    want = table.groupBy("id", "v", "d").agg(F.count("*").alias("n"))
    got = copies.count_copies(table, "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert copies.one_per_key(table, ["id"]).count() == 51


def test_rows_without_copies_do_not_travel(spark):
    rows = spark.range(0, 60, 1, 3)  # partition p holds 20 p to 20 p + 19
    stayed = F.spark_partition_id() == F.floor(F.col("id") / 20)
    for out in (drop_duplicates(rows), copies.one_per_key(rows, ["id"])):
        assert out.select("id", stayed.alias("stayed")).where("stayed").count() == 60

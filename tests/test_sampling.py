import math
import re

import pytest
from pyspark.sql import functions as F

from cardiolens.functions.random import number_copies
from cardiolens.jobs.cleaning_jobs import clean_survey
from cardiolens.operators import sampling


def test_sample_same_on_any_partitioning(spark, sf001):
    table = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    a = sampling.poisson_sample(table, 0.25, 42)
    b = sampling.poisson_sample(table.repartition(13), 0.25, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_draw_independently(spark):
    rows = [(1, "x")] * 4000
    df = spark.createDataFrame(rows, "id long, v string")
    total = sampling.poisson_sample(df, 0.5, 7).count()
    assert abs(total - 2000) <= 5 * math.sqrt(2000) + 5


def test_tied_classes_pass_through(spark):
    df = spark.createDataFrame([(i, "Yes" if i % 2 else "No") for i in range(10)], "response_id long, y string")
    assert sampling.oversample(df, "y", 42, ["response_id"]).count() == 10


def test_ten_to_three(spark):
    df = spark.createDataFrame([(i, "No" if i < 10 else "Yes") for i in range(13)], "response_id long, y string")
    out = sampling.oversample(df, "y", 42, ["response_id"])
    assert out.where("y = 'No'").count() == 10 and out.where("y = 'Yes'").count() >= 9


@pytest.mark.parametrize("seed", [1, 2])
def test_positions_independent_of_partitioning(spark, seed):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    a = sampling.random_positions(df, seed, ["k"])
    b = sampling.random_positions(df.repartition(7), seed, ["k"])
    assert a.exceptAll(b).count() == 0


def test_numbering_moves_only_copies(spark):
    rows = spark.range(0, 60, 1, 3)  # partition p holds 20 p to 20 p + 19
    stayed = F.spark_partition_id() == F.floor(F.col("id") / 20)
    assert number_copies(rows, "c").select("c", stayed.alias("stayed")).where("stayed AND c = 1").count() == 60
    thrice = number_copies(rows.unionAll(rows.where("id = 7")).unionAll(rows.where("id = 7")), "c").where("id = 7")
    assert sorted(r.c for r in thrice.collect()) == [1, 2, 3]


def test_shuffled_rows_travel_once(spark):
    out = sampling.random_positions(spark.range(0, 500, 1, 3), 42, ["id"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(__stretch#\w+, __before", plan)) == 1 and "FileScan" not in plan
    assert sorted(r.position for r in out.collect()) == list(range(1, 501))

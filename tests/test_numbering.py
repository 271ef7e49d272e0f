import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockline.operators.numbering import number_by_stretch, number_within


def test_numbering_equals_a_window_row_number(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["f1", "f2", "f3", None]), rng.randint(0, 50), rng.random()) for _ in range(3000)]
    # verbatim repeats and a group that dominates
    rows += [("f1", 7, 0.5)] * 20 + [("hot", i % 5, float(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, a int, b double").repartition(13)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    got = number_within(df, "g", order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = ["g", "a", "b", "n"]
    assert sorted(map(tuple, got.select(key).collect()), key=str) == sorted(map(tuple, want.select(key).collect()), key=str)


def test_stretches_of_a_text_follow_each_other(spark):
    pick = random.Random(2)
    # Made-up rows: texts shorter than a stretch's start, nulls in both columns, and repeats.
    rows = [(pick.choice(["f1", "f2", None]), pick.choice(["2020-01-01 0", "2020-01-01 08:1", "2020-01-01 08:10", "", None, "x"]) , pick.randrange(9))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "file string, at string, v int")
    order = [F.col("at").asc_nulls_last(), F.col("v")]
    got = number_by_stretch(df, "file", F.left("at", F.lit(13)), order)
    want = df.withColumn("row_no", F.row_number().over(Window.partitionBy("file").orderBy(*order)))
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)

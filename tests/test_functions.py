import datetime as dt
import random

from pyspark.sql import functions as F

from dockline.functions import EARTH_RADIUS_KM, clear_negative_zero, haversine, round_half_away, whole_second_minutes
from dockline.operators.medians import exact_median


def test_round_half_away_uses_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (-0.04,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got[:4] == [1.0, 2.5, -2.5, 0.13]
    assert got[5] is None
    ones = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    assert ones[1:3] == [3.0, -3.0]
    cleared = df.select(clear_negative_zero(round_half_away(F.col("x"), 1))).collect()[4][0]
    assert str(cleared) == "0.0"


def test_minutes_count_whole_second_boundaries(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2021, 1, 1, 0, 0, 0, 900000), dt.datetime(2021, 1, 1, 0, 1, 0, 100000)),
            (dt.datetime(2021, 1, 1, 0, 0, 0), dt.datetime(2021, 1, 1, 0, 0, 59)),
            (dt.datetime(2021, 1, 1, 0, 1, 0), dt.datetime(2021, 1, 1, 0, 0, 0)),
            (dt.datetime(2021, 1, 1, 0, 0, 0), None),
        ],
        "s timestamp_ntz, e timestamp_ntz",
    )
    got = [r[0] for r in df.select(whole_second_minutes(F.col("s"), F.col("e"))).collect()]
    assert got == [1.0, 59 / 60, -1.0, None]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(40.0, -74.0, 41.0, -74.0)], "a double, b double, c double, d double")
    km = df.select(haversine(F.col("a"), F.col("b"), F.col("c"), F.col("d"), EARTH_RADIUS_KM)).first()[0]
    assert abs(km - 111.19) < 0.01


def test_histogram_median_equals_builtin_median(spark):
    rng = random.Random(3)
    rows = []
    for g in range(40):
        n = rng.randint(1, 30)
        for _ in range(n):
            rows.append((g, rng.choice([None, round(rng.uniform(-5, 5), 2), 1.5])))
    rows.append((99, None))  # a group with no values yields no row
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], F.col("v"), "m").collect()}
    want = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-12

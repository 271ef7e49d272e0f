import datetime as dt

from pyspark.sql import functions as F

from dockline.operators import weather

SCHEMA = (
    "payload_id long, fetched_at timestamp_ntz, latitude double, longitude double, timezone string, "
    "daily struct<time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>, "
    "precipitation_sum: array<double>, snowfall_sum: array<double>, wind_speed_10m_max: array<double>>"
)


def payloads(spark):
    old = (1, dt.datetime(2024, 1, 1), 40.7, -74.0, "America/New_York",
           (["2019-01-01", "2019-01-02", "2019-01-03"], [1.0, 2.0, 3.0], [0.0, 0.0, 0.0], [0.4, 5.0, 0.5], [0.0, 0.0, 0.0],
            [9.0, 9.0, 9.0]))
    # the newer fetch lacks a day, has a null element and a shorter array
    new = (2, dt.datetime(2025, 1, 1), 40.7, -74.0, "America/New_York",
           (["2019-01-02", "2019-01-03", "2019-01-04"], [20.0, None, 40.0], [1.0, 1.0, 1.0], [None, 0.49, 6.0],
            [0.0, 0.0], [1.0, 1.0, 1.0]))
    return spark.createDataFrame([old, new], SCHEMA)


def test_flatten_pads_short_arrays_with_null(spark):
    rows = {(r.payload_id, r.time): r for r in weather.flatten_weather_payloads(payloads(spark)).collect()}
    assert len(rows) == 6
    assert rows[(2, "2019-01-04")].snowfall_sum is None
    assert rows[(2, "2019-01-03")].temperature_2m_max is None


def test_latest_fetch_is_landed_alone(spark):
    rows = weather.land_weather(payloads(spark)).orderBy("time").collect()
    assert [r.time for r in rows] == ["2019-01-02", "2019-01-03", "2019-01-04"]


def test_merge_takes_each_day_whole_from_the_newest_fetch(spark):
    rows = {r.weather_date: r for r in weather.merge_weather_fetches(payloads(spark)).collect()}
    assert rows[dt.date(2019, 1, 1)].payload_id == 1
    assert rows[dt.date(2019, 1, 2)].payload_id == 2 and rows[dt.date(2019, 1, 2)].precip_mm is None


def test_precipitation_classes_at_the_thresholds(spark):
    staged = weather.stg_weather(weather.land_weather(payloads(spark)))
    dim = weather.dim_date(spark, staged, "2019-01-01", "2019-01-06")
    got = {r.date_key.day: (r.precip_class, r.iso_dow, r.is_weekend) for r in dim.collect()}
    assert got[1] == ("drizzle", 2, False)  # no weather that day
    assert got[2][0] == "drizzle"  # null precipitation
    assert got[3][0] == "dry"  # 0.49 mm
    assert got[4][0] == "wet"  # 6 mm
    assert got[5] == ("drizzle", 6, True)
    assert dim.count() == 5


def test_calendar_spans_the_window(spark):
    cal = weather.calendar(spark)
    assert cal.count() == 2192
    assert cal.agg(F.min("date_key"), F.max("date_key")).first() == (dt.date(2019, 1, 1), dt.date(2024, 12, 31))

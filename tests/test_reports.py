"""Report semantics on small hand-built facts and daily counts."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from dockline.plans import analyses, reports

D = dt.date
T = dt.datetime
DAILY = "date_key date, year bigint, month bigint, is_weekend boolean, precip_class string, temp_max_c double, trips bigint"
FACT = (
    "trip_id string, system string, date_key date, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "duration_min double, rider_type string, bike_type string, start_station_sk bigint, start_station_key bigint, "
    "end_station_sk bigint, end_station_key bigint, start_area string, end_area string, is_round_trip boolean, "
    "dock_distance_km double, is_dockless boolean, is_unresolved_station boolean, is_bad_duration boolean, "
    "is_out_of_window boolean"
)


def trip(i, start, s_key, e_key, area="Jersey City", minutes=10.0, bike="classic", rider="member"):
    return (f"t{i}", "current", start.date(), start, start + dt.timedelta(minutes=minutes), minutes, rider, bike,
            s_key, s_key, e_key, e_key, area, area, s_key == e_key, 1.0, False, False, False, False)


def test_planted_rain_effect_is_recovered(spark):
    rng = random.Random(1)
    rows = []
    day = D(2022, 1, 1)
    while day < D(2024, 1, 1):
        weekend = day.isoweekday() >= 6
        base = 400 * (1.5 if day.month in (6, 7, 8) else 1.0) * (0.6 if weekend else 1.0)
        cls = rng.choice(["wet", "dry", "dry", "drizzle"])
        trips = base * (0.7 if cls == "wet" else 1.0) * math.exp(rng.gauss(0, 0.02))
        rows.append((day, day.year, day.month, weekend, cls, 20.0, int(round(trips))))
        day += dt.timedelta(days=1)
    daily = spark.createDataFrame(rows, DAILY)
    rain = reports.weather_effect(daily).first()
    assert rain.comparison.startswith("wet day")
    assert abs(rain.pct_change_in_trips - (-30.0)) < 1.5
    fit = analyses.rain_effect_regression(daily).first()
    assert abs(fit.b - math.log(0.7)) < 0.02 and fit.cells > 40


def test_bins_and_missing_cells(spark):
    rows = [
        (D(2022, 1, 3), 2022, 1, False, "dry", None, 100),   # no temperature: lowest band
        (D(2022, 1, 4), 2022, 1, False, "dry", -7.0, 100),
        (D(2022, 1, 5), 2022, 1, False, "dry", 4.9, 100),
        (D(2022, 1, 6), 2022, 1, False, "dry", 5.0, 100),
        (D(2022, 1, 7), 2022, 1, False, "drizzle", 30.0, 50),
    ]
    daily = spark.createDataFrame(rows, DAILY)
    bins = {r.bin: (r.label, r.days) for r in reports.temperature_bins(daily).collect()}
    assert bins == {-5: ("below 0", 2), 0: ("0 to 5", 1), 5: ("5 to 10", 1)}
    out = reports.weather_effect(daily).collect()
    assert out[0].comparison == "wet day (>= 5 mm) vs dry day" and out[0].cells == 0
    assert out[0].pct_change_in_trips is None
    assert [r.comparison for r in out[1:]] == [
        "dry day, max temp below 0 C, vs its month",
        "dry day, max temp 0 to 5 C, vs its month",
        "dry day, max temp 5 to 10 C, vs its month",
    ]


def test_zero_base_year_gives_null_index(spark):
    df = spark.createDataFrame([(2019, 0, 5), (2020, 3, 10)], "year bigint, a bigint, b bigint")
    got = [tuple(r) for r in reports.index_to_first(df, "year", ["a", "b"]).orderBy("year").collect()]
    assert got == [(2019, 0, 5, None, 100.0), (2020, 3, 10, None, 200.0)]


def test_outage_gaps_of_13_and_14_days(spark):
    days = spark.createDataFrame(
        [(1, D(2022, 1, 1)), (1, D(2022, 1, 15)), (1, D(2022, 1, 30)), (2, D(2022, 3, 1))],
        "station_key bigint, date_key date",
    )
    got = [tuple(r) for r in reports.activity_gaps(days, 14).collect()]
    assert got == [(1, D(2022, 1, 16), D(2022, 1, 29), 14)]


def test_commuter_flows_zero_net_drains_and_ties_break_on_key(spark):
    dim_schema = "station_key bigint, station_name string, area string, is_public boolean, is_latest_version boolean"
    dim = spark.createDataFrame(
        [(k, f"S{k}", "Hoboken" if k == 9 else "Jersey City", k != 8, True) for k in range(1, 11)]
        + [(11, "Far", "New York", True, True)],
        dim_schema,
    )
    monday = T(2024, 3, 4, 8, 0)
    rows, i = [], 0
    # stations 1-7 each receive one more arrival than departures: a tie for the six fills
    for k in range(1, 8):
        rows.append(trip(i, monday, 10, k)); i += 1
    # station 8 is not public; 11 is outside New Jersey; both must be ignored
    rows.append(trip(i, monday, 11, 8)); i += 1
    # station 9 has equal arrivals and departures
    rows.append(trip(i, monday, 9, 10)); i += 1
    rows.append(trip(i, monday, 10, 9)); i += 1
    # weekend and off-peak trips do not count
    rows.append(trip(i, T(2024, 3, 9, 8, 0), 1, 2)); i += 1
    rows.append(trip(i, T(2024, 3, 5, 10, 0), 1, 2)); i += 1
    fact = spark.createDataFrame(rows, FACT)
    out = {r.station_key: r for r in reports.commuter_flows(fact, dim).collect()}
    fills = sorted(k for k, r in out.items() if r.morning_pattern == "fills")
    assert fills == [1, 2, 3, 4, 5, 6]
    assert out[9].morning_pattern == "drains" and out[9].net_per_weekday == 0.0
    assert str(out[9].net_per_weekday) == "0.0"
    assert out[10].net_per_weekday == -7.0
    assert 8 not in out and 11 not in out


def test_rider_mix_medians_and_shares(spark):
    start = T(2023, 5, 1, 9, 0)
    rows = [
        trip(0, start, 1, 2, minutes=4.0),
        trip(1, start, 1, 2, minutes=6.0),
        trip(2, start, 1, 1, minutes=9.0),  # a round trip: its distance is left out
        trip(3, start, 2, 3, minutes=20.0, bike="electric", rider="casual"),
    ]
    fact = spark.createDataFrame(rows, FACT).withColumn(
        "dock_distance_km", F.when(F.col("trip_id") == "t1", 3.0).otherwise(F.col("dock_distance_km"))
    )
    r = reports.rider_mix(fact).first()
    assert (r.trips, r.pct_casual, r.pct_electric) == (4, 25.0, 25.0)
    assert (r.median_min_classic, r.median_min_electric) == (6.0, 20.0)
    assert (r.median_km_classic, r.median_km_electric) == (2.0, 1.0)


def test_hour_band_boundaries(spark):
    hours = spark.createDataFrame([(h,) for h in range(24)], "h int")
    got = {r.h: r.band for r in hours.select("h", analyses.hour_band(F.col("h")).alias("band")).collect()}
    assert [got[h] for h in (6, 7, 9, 10, 15, 16, 19, 20, 0)] == [
        "night", "morning peak", "morning peak", "midday", "midday", "evening peak", "evening peak", "night", "night"
    ]

"""Like-for-like growth against figures worked out by hand."""

import datetime as dt

from dockline.plans import reports
from tests.test_reports import FACT, trip

T = dt.datetime


def test_growth_counts_only_stations_open_throughout(spark):
    dim = spark.createDataFrame([
        (1, "Jersey City", T(2019, 1, 31, 23, 59), T(2021, 1, 31)),
        (1, "Jersey City", T(2021, 2, 1), T(2024, 12, 1)),  # renumbered, still the same station
        (2, "Jersey City", T(2019, 2, 1), T(2024, 12, 31)),  # opened a minute too late
        (3, "Jersey City", T(2019, 1, 5), T(2024, 11, 30, 23, 59, 59)),  # closed a second too early
        (4, "Hoboken", T(2019, 1, 5), T(2024, 12, 31)),
    ], "station_key bigint, area string, first_seen timestamp_ntz, last_seen timestamp_ntz")
    starts = {2019: {1: 2, 3: 1, 4: 1}, 2024: {1: 3, 2: 2, 4: 5}}
    rows = [trip(f"{year}-{key}-{n}", T(year, 6, 1, 12), key, 1, "Hoboken" if key == 4 else "Jersey City")
            for year, stations in starts.items() for key, count in stations.items() for n in range(count)]
    bad_duration = trip("bad", T(2024, 6, 1, 12), 1, 1)
    rows.append((*bad_duration[:18], True, False))
    growth = reports.like_for_like_growth(spark.createDataFrame(rows, FACT), dim)
    assert [tuple(r) for r in growth.collect()] == [
        (2019, 4, 3, 2, 1, 100, 100, 100),
        (2024, 10, 5, 3, 1, 250, 167, 150),
    ]

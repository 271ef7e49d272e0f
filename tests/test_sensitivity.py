"""Fleet peaks, intervals and the sweep of identity limits. All trips are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from dockline.operators import identity, staging
from dockline.plans import planning, sensitivity
from tests.rides import moving_docks
from tests.test_reports import FACT, trip

T = dt.datetime


def test_a_returned_bike_does_not_overlap_the_next_and_midnight_splits_rides(spark):
    rides = [trip(1, T(2022, 1, 1, 8), 1, 2, minutes=30.0), trip(2, T(2022, 1, 1, 8, 30), 1, 2, minutes=30.0),  # one after the other
             trip(3, T(2022, 1, 1, 8, 45), 1, 2, minutes=5.0), trip(4, T(2022, 1, 1, 8, 46), 1, 2, minutes=1.0),
             trip(5, T(2022, 1, 1, 23), 1, 2, minutes=90.0), trip(6, T(2022, 1, 2, 0, 10), 1, 2, minutes=5.0),
             trip(7, T(2022, 1, 3, 23), 1, 2, minutes=60.0),  # back at midnight: not out on the 4th
             (*trip(8, T(2022, 1, 5, 8), 1, 2)[:18], True, False), (*trip(9, T(2022, 1, 5, 8), 1, 2)[:18], None, False)]
    assert sorted(map(tuple, planning.peak_bikes_out(spark.createDataFrame(rides, FACT)).collect())) == [
        (dt.date(2022, 1, 1), 3, T(2022, 1, 1, 8, 46)), (dt.date(2022, 1, 2), 2, T(2022, 1, 2, 0, 10)), (dt.date(2022, 1, 3), 1, T(2022, 1, 3, 23))]


def test_interval_holds_the_middle_of_redrawn_ratios(spark):
    rng = np.random.default_rng(3)
    units = np.c_[rng.integers(0, 90, 25), rng.integers(1, 60, 25)].astype(float)
    frame = spark.createDataFrame(units.tolist(), "a double, b double")
    name, n, estimate, low, high = sensitivity.ratio_interval(frame, "x").first()
    sums = units[rng.integers(0, 25, (200_000, 25))].sum(1)
    drawn = sums[:, 0] / sums[:, 1]
    assert (name, n) == ("x", 25) and estimate == pytest.approx(units[:, 0].sum() / units[:, 1].sum())
    assert 0.02 <= (drawn <= low).mean() and (drawn < low).mean() <= 0.03
    assert 0.02 <= (drawn >= high).mean() and (drawn > high).mean() <= 0.03
    assert sensitivity.ratio_interval(frame.repartition(5), "x").first()[2:] == (estimate, low, high)


def test_no_units_or_no_base_give_no_interval(spark):
    frame = spark.createDataFrame([(3.0, 0.0)], "a double, b double")
    assert tuple(sensitivity.ratio_interval(frame, "x").first()) == ("x", 1, None, None, None)
    assert tuple(sensitivity.ratio_interval(frame.limit(0), "x").first()) == ("x", 0, None, None, None)


def test_sweep_links_more_with_wider_limits(spark, tmp_path):
    stg = staging.stg_trips(*moving_docks(spark)).cache()
    sources = identity.station_sources(identity.trip_endpoints(stg)).cache()
    got = {tuple(r)[:2]: tuple(r)[2:4] for r in sensitivity.identity_limits_sweep(
        stg, sources, f"file:{tmp_path}", days=(60, 200), metres=(30, 150)).collect()}
    # Harbor keeps its place, Mill moves 60 m, Park is dark for more than four months.
    assert {k: links for k, (links, _) in got.items()} == {(60, 30): 1, (60, 150): 2, (200, 30): 2, (200, 150): 3}
    assert len({links + stations for links, stations in got.values()}) == 1

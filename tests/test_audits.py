"""Each audit catches a deliberately broken table and passes a correct one."""

import datetime as dt

from dockline.plans import audits, reports

T = dt.datetime
DIM = (
    "station_sk long, station_key long, version_no int, source_id string, system string, station_name string, "
    "area string, is_public boolean, lat double, lng double, moved_m_from_previous double, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, endpoint_events long, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_latest_version boolean"
)
START, END = T(1900, 1, 1), T(9999, 12, 31)


def version(sk, key, no, sid, system, name, vfrom, vto, latest):
    return (sk, key, no, sid, system, name, "Jersey City", True, 40.7, -74.0, None if no == 1 else 10.0,
            T(2020, 1, 1), T(2020, 2, 1), 10, vfrom, vto, latest)


def test_overlap_audit(spark):
    good = [
        version(1, 1, 1, "1", "legacy", "A", START, T(2021, 2, 1), False),
        version(2, 1, 2, "JC1", "current", "A", T(2021, 2, 1), END, True),
    ]
    assert audits.audit_version_overlap(spark.createDataFrame(good, DIM)).count() == 0
    broken = good + [
        version(3, 2, 1, "2", "legacy", "B", START, T(2021, 3, 1), False),
        version(4, 2, 2, "JC2", "current", "B", T(2021, 2, 1), T(2022, 1, 1), False),
        version(5, 2, 3, "JC3", "current", "B", T(2021, 6, 1), END, True),
    ]
    got = sorted(tuple(r) for r in audits.audit_version_overlap(spark.createDataFrame(broken, DIM)).collect())
    assert got == [(2, 3, 4), (2, 4, 5)]


def test_name_agreement_and_renames(spark):
    dim = spark.createDataFrame([
        version(1, 1, 1, "1", "legacy", "A", START, T(2021, 2, 1), False),
        version(2, 1, 2, "JC1", "current", "A", T(2021, 2, 1), T(2022, 1, 1), False),
        version(3, 1, 3, "JC9", "current", "A2", T(2022, 1, 1), END, True),
        version(4, 2, 1, "2", "legacy", None, START, T(2021, 2, 1), False),
        version(5, 2, 2, "JC2", "current", None, T(2021, 2, 1), END, True),
    ], DIM)
    assert tuple(audits.audit_name_agreement(dim).first()) == (2, 1, 0.5)
    renames = [(r.station_key, r.version_no, r.old_name, r.new_name) for r in audits.station_renames(dim).collect()]
    assert renames == [(1, 3, "A", "A2")]
    lineage = {r.station_key: (r.source_ids, r.n_versions, r.latest_name) for r in audits.station_lineage(dim).collect()}
    assert lineage == {1: (["1", "JC1", "JC9"], 3, "A2"), 2: (["2", "JC2"], 2, None)}
    history = reports.station_history(dim).collect()
    assert [r.source_id for r in history] == ["1", "JC1", "JC9"]


FACT = (
    "trip_id string, system string, start_station_sk long, is_dockless boolean, is_unresolved_station boolean"
)


def test_grain_and_unflagged_audits(spark):
    stg = spark.createDataFrame([("a",), ("b",), (None,)], "trip_id string")
    fact = spark.createDataFrame([
        ("a", "current", 1, False, False),
        ("a", "current", 1, False, False),
        (None, "current", None, True, False),
        (None, "current", None, False, False),
    ], FACT)
    assert tuple(audits.audit_trip_grain(stg, fact).first()) == (3, 4, 2)
    assert audits.audit_unflagged_misses(fact).first()[0] == 1

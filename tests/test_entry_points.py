"""The two entry points report row counts that equal the named jobs' row counts."""

import os

from dockline import jobs


def test_build_and_export_counts(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    built = {r.name: (r.kind, r.row_count) for r in jobs.build_warehouse(spark, raw).collect()}
    assert {k for k, (kind, _) in built.items() if kind == "table"} == {
        "stg_trips", "stg_weather", "station_sources", "dim_station", "dim_date", "fct_trips"
    }
    for name, (_, count) in built.items():
        assert getattr(jobs, name)(spark, raw).count() == count, name
    exported = {r.file_name: r.row_count for r in jobs.export_dashboard(spark, raw).collect()}
    assert exported["stations.csv"] == jobs.station_totals(spark, raw).count()
    assert exported["monthly_trips.csv"] == jobs.monthly_trips(spark, raw).count()
    assert len(exported) == 7

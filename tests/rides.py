"""Small made-up ride tables for unit tests, in the landed raw layouts (all text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEGACY_COLUMNS = (
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender", "file_name",
)
CURRENT_COLUMNS = (
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
    "file_name",
)


def legacy_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in LEGACY_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in LEGACY_COLUMNS))


def current_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in CURRENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in CURRENT_COLUMNS))


def legacy_trip(start_id, start_name, start_pos, end_id, end_name, end_pos, start, stop, bike="1", user="Subscriber",
                file="JC-201901.csv"):
    return {
        "tripduration": "0", "starttime": start, "stoptime": stop,
        "start_station_id": start_id, "start_station_name": start_name,
        "start_station_latitude": None if start_pos is None else str(start_pos[0]),
        "start_station_longitude": None if start_pos is None else str(start_pos[1]),
        "end_station_id": end_id, "end_station_name": end_name,
        "end_station_latitude": None if end_pos is None else str(end_pos[0]),
        "end_station_longitude": None if end_pos is None else str(end_pos[1]),
        "bikeid": bike, "usertype": user, "birth_year": "1980", "gender": "1", "file_name": file,
    }


def current_trip(ride_id, start_id, start_name, start_pos, end_id, end_name, end_pos, start, end, kind="classic_bike",
                 rider="member", file="JC-202102.csv"):
    return {
        "ride_id": ride_id, "rideable_type": kind, "started_at": start, "ended_at": end,
        "start_station_name": start_name, "start_station_id": start_id,
        "end_station_name": end_name, "end_station_id": end_id,
        "start_lat": None if start_pos is None else str(start_pos[0]),
        "start_lng": None if start_pos is None else str(start_pos[1]),
        "end_lat": None if end_pos is None else str(end_pos[0]),
        "end_lng": None if end_pos is None else str(end_pos[1]),
        "member_casual": rider, "file_name": file,
    }


# Docks of the station scenario (degrees): one stays, one moves 60 m north, one closes for months.
HARBOR = (40.7190, -74.0450)
MILL = (40.7260, -74.0380)
MILL_NORTH = (40.72654, -74.0380)
PARK = (40.7330, -74.0620)


def moving_docks(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Made-up rides at three docks around the renumbering.

    Harbor is renumbered in place; Mill is renumbered, renamed and moved; Park closes in October
    and a dock at its place opens in March, too late to be the same one. One e-bike ride ends away
    from any dock, and one ride is published again in the next month's file.
    """
    legacy = [legacy_trip("3101", "Harbor", HARBOR, "3102", "Mill", MILL, f"2021-01-{d:02d} 17:30:00",
                          f"2021-01-{d:02d} 17:42:00", bike=str(d)) for d in range(5, 15)]
    legacy += [legacy_trip("3103", "Park", PARK, "3103", "Park", PARK, f"2020-10-{d} 12:00:00",
                           f"2020-10-{d} 12:12:00", bike=str(d), file="JC-202010.csv") for d in range(20, 25)]
    current = [current_trip(f"h{d}", "JC210", "Harbor", HARBOR, "JC211", "Mill North", MILL_NORTH,
                            f"2021-02-{d:02d} 09:15:00", f"2021-02-{d:02d} 09:40:00") for d in range(8, 18)]
    current += [current_trip(f"p{d}", "JC212", "Park", PARK, "JC212", "Park", PARK, f"2021-03-{d:02d} 12:00:00",
                             f"2021-03-{d:02d} 12:12:00", file="JC-202103.csv") for d in range(1, 6)]
    current.append(current_trip("away", "JC210", "Harbor", (HARBOR[0] + 0.0004, HARBOR[1]), None, None, None,
                                "2021-02-20 10:00:00", "2021-02-20 10:30:00", kind="electric_bike", rider="casual"))
    for stamp, file in (("", "JC-202102.csv"), (".250", "JC-202103.csv")):
        current.append(current_trip("twice", "JC210", "Harbor", HARBOR, "JC210", "Harbor", HARBOR,
                                    f"2021-02-28 23:50:00{stamp}", f"2021-02-28 23:58:00{stamp}", file=file))
    return legacy_df(spark, legacy), current_df(spark, current)

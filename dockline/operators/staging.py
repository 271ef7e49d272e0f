"""Staging: both trip layouts normalised into one trip shape.

The legacy layout (until 2021-01) has no ride key, so each row gets a synthetic
``trip_id`` from its file month and its position in the file. The current layout
(from 2021-02) keys rides by ``ride_id``, but a ride that starts on a month's last
evening is republished in the next month's file; one copy per ride is kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import parse_double, parse_timestamp, whole_second_minutes
from dockline.operators.numbering import number_by_stretch
from dockline.session import shared_folder
from dockline.sources.sinks import FEW, save_table

STAGED_COLUMNS = (
    "trip_id",
    "system",
    "started_at",
    "ended_at",
    "start_station_source_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_source_id",
    "end_station_name",
    "end_lat",
    "end_lng",
    "rider_type",
    "bike_type",
    "coords_are_dock",
    "duration_min",
)

# Legacy rows are numbered within their file by the text of these columns first.
LEGACY_NUMBER_ORDER = ("starttime", "bikeid", "start_station_id")


def file_month(file_name: Column) -> Column:
    """The six digits after 'JC-' in a landed file name ('' when absent)."""
    return F.regexp_extract(file_name, r"JC-([0-9]{6})", 1)


def _empty_to_null(c: str) -> Column:
    return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))


def _padded(n: Column, width: int = 6) -> Column:
    text = n.cast("string")
    # zero-pad to at least ``width`` digits, never truncate longer numbers
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def normalize_legacy(rows: DataFrame) -> DataFrame:
    """Legacy-layout rows in the staged shape, without the synthetic ``trip_id``."""
    started = parse_timestamp(F.col("starttime"))
    ended = parse_timestamp(F.col("stoptime"))
    return rows.select(
        F.lit("legacy").alias("system"),
        started.alias("started_at"),
        ended.alias("ended_at"),
        _empty_to_null("start_station_id").alias("start_station_source_id"),
        _empty_to_null("start_station_name").alias("start_station_name"),
        parse_double(F.col("start_station_latitude")).alias("start_lat"),
        parse_double(F.col("start_station_longitude")).alias("start_lng"),
        _empty_to_null("end_station_id").alias("end_station_source_id"),
        _empty_to_null("end_station_name").alias("end_station_name"),
        parse_double(F.col("end_station_latitude")).alias("end_lat"),
        parse_double(F.col("end_station_longitude")).alias("end_lng"),
        F.when(F.col("usertype") == "Subscriber", "member")
        .when(F.col("usertype") == "Customer", "casual")
        .otherwise(F.lit(None).cast("string"))
        .alias("rider_type"),
        F.lit("classic").alias("bike_type"),
        F.lit(True).alias("coords_are_dock"),
        whole_second_minutes(started, ended).alias("duration_min"),
        *[c for c in ("trip_id",) if c in rows.columns],
    )


def number_legacy(legacy_rides: DataFrame) -> DataFrame:
    """Legacy-layout rows as they are, with a synthetic ``trip_id``.

    ``trip_id`` is ``L-<file month>-<row number in file>``; rows are numbered by
    the text of starttime, bikeid and start_station_id, then the remaining
    columns, nulls last.
    """
    rest = [c for c in legacy_rides.columns if c not in ("file_name", *LEGACY_NUMBER_ORDER)]
    order = [F.col(c).asc_nulls_last() for c in (*LEGACY_NUMBER_ORDER, *rest)]
    hour = F.left(F.col(LEGACY_NUMBER_ORDER[0]), F.lit(13))  # of the start time's text
    return number_by_stretch(legacy_rides, "file_name", hour, order, "row_no").withColumn(
        "trip_id",
        F.concat(F.lit("L-"), file_month(F.col("file_name")), F.lit("-"), _padded(F.col("row_no"))),
    ).drop("row_no")


def stage_legacy_trips(legacy_rides: DataFrame) -> DataFrame:
    """Legacy-layout rows in the staged shape, one per input row (repeats stay)."""
    return normalize_legacy(number_legacy(legacy_rides)).select(*STAGED_COLUMNS)


def own_month_rank(current_rides: DataFrame) -> Column:
    """0 when a copy sits in the file of the month it started in, 1 when not, 2 when unknown."""
    started = parse_timestamp(F.col("started_at"))
    start_month = (F.year(started) * 100 + F.month(started)).cast("string")
    in_own_month = file_month(F.col("file_name")) == start_month
    return F.when(in_own_month, 0).when(~in_own_month, 1).otherwise(2)


def preferred_copy_order(current_rides: DataFrame) -> list[Column]:
    """Sort order that puts the preferred copy of a ride first.

    Order: copy in its own month (true, false, unknown), then the smaller file
    name, then the text of the remaining columns, nulls last.
    """
    rest = [c for c in current_rides.columns if c not in ("ride_id", "file_name")]
    return [
        own_month_rank(current_rides),
        F.col("file_name").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def keep_preferred_copies(current_rides: DataFrame) -> DataFrame:
    """One raw row per ride_id (all null ride_ids form one group): the preferred copy.

    Rides published once, nearly all, pass as they are. Only a hash of each ride_id is shuffled to
    find the others. The hashes that repeat are stored and, being few, sent to the rides, which stay
    where they are read. Where more than ``FEW`` repeat, all rides are shuffled once instead. Spark plans a top-1 with
    a partial group limit before the shuffle, so even a very large group (such as the rows without a ride_id) leaves
    each map task as a single row.
    """
    spark = current_rides.sparkSession
    hashed = F.xxhash64("ride_id").alias("__hash")
    folder = f"{shared_folder(spark)}/dockline/repeated/{uuid.uuid4().hex}"
    save_table(current_rides.select(hashed).groupBy("__hash").count().where("count > 1").select("__hash"), folder)
    repeated = spark.read.schema("__hash long").parquet(folder)
    by_ride = Window.partitionBy("ride_id").orderBy(*preferred_copy_order(current_rides))

    def chosen(rides: DataFrame) -> DataFrame:
        return rides.withColumn("__copy", F.row_number().over(by_ride)).where(F.col("__copy") == 1).select(current_rides.columns)

    if repeated.count() > FEW:
        return chosen(current_rides)
    rides, repeated = current_rides.withColumn("__hash", hashed), F.broadcast(repeated)
    once = rides.join(repeated, "__hash", "left_anti").select(current_rides.columns)
    return once.union(chosen(rides.join(repeated, "__hash", "left_semi")))


def normalize_current(kept: DataFrame) -> DataFrame:
    """Current-layout raw rows in the staged shape."""
    started = parse_timestamp(F.col("started_at"))
    ended = parse_timestamp(F.col("ended_at"))
    return kept.select(
        F.col("ride_id").alias("trip_id"),
        F.lit("current").alias("system"),
        started.alias("started_at"),
        ended.alias("ended_at"),
        _empty_to_null("start_station_id").alias("start_station_source_id"),
        _empty_to_null("start_station_name").alias("start_station_name"),
        parse_double(F.col("start_lat")).alias("start_lat"),
        parse_double(F.col("start_lng")).alias("start_lng"),
        _empty_to_null("end_station_id").alias("end_station_source_id"),
        _empty_to_null("end_station_name").alias("end_station_name"),
        parse_double(F.col("end_lat")).alias("end_lat"),
        parse_double(F.col("end_lng")).alias("end_lng"),
        F.col("member_casual").alias("rider_type"),
        F.when(F.col("rideable_type") == "electric_bike", "electric").otherwise("classic").alias("bike_type"),
        (F.col("rideable_type") != "electric_bike").alias("coords_are_dock"),
        whole_second_minutes(started, ended).alias("duration_min"),
    )


def stage_current_trips(current_rides: DataFrame) -> DataFrame:
    """Current-layout rides in the staged shape, one row per ride_id."""
    return normalize_current(keep_preferred_copies(current_rides))


def stg_trips(legacy_rides: DataFrame, current_rides: DataFrame) -> DataFrame:
    """Both layouts in one shape: the bag union by column name. Nothing is filtered."""
    return stage_legacy_trips(legacy_rides).unionByName(stage_current_trips(current_rides))


def republished_rides(current_rides: DataFrame) -> DataFrame:
    """Rides published more than once, with the file staging keeps for each."""
    repeated = (
        current_rides.where(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("file_name")).alias("files"))
        .where(F.col("copies") > 1)
    )
    kept = keep_preferred_copies(
        current_rides.where(F.col("ride_id").isNotNull()).join(repeated.select("ride_id"), "ride_id", "left_semi")
    ).select("ride_id", F.col("file_name").alias("kept_file"), own_month_rank(current_rides).alias("__rank"))
    return repeated.join(kept, "ride_id", "inner").select(
        "ride_id",
        F.col("copies").cast("long").alias("copies"),
        "files",
        "kept_file",
        F.when(F.col("__rank") == 0, True)
        .when(F.col("__rank") == 1, False)
        .otherwise(F.lit(None).cast("boolean"))
        .alias("in_own_month"),
    )


# Raw text columns that staging casts, per table: (column, target type).
CAST_CHECKS = {
    "legacy_rides": (
        ("starttime", "timestamp"),
        ("stoptime", "timestamp"),
        ("start_station_latitude", "double"),
        ("start_station_longitude", "double"),
        ("end_station_latitude", "double"),
        ("end_station_longitude", "double"),
    ),
    "current_rides": (
        ("started_at", "timestamp"),
        ("ended_at", "timestamp"),
        ("start_lat", "double"),
        ("start_lng", "double"),
        ("end_lat", "double"),
        ("end_lng", "double"),
    ),
}

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _parses(text: Column, kind: str) -> Column:
    if kind == "timestamp":
        return text.rlike(_TIMESTAMP_TEXT) & text.try_cast("timestamp_ntz").isNotNull()
    return text.rlike(_DOUBLE_TEXT)


def raw_cast_audit(table_name: str, raw: DataFrame) -> DataFrame:
    """Per typed column of a raw trip table: rows, nulls, blanks and values that do not parse.

    One scan of the table computes every count.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for col_name, kind in CAST_CHECKS[table_name]:
        text = F.trim(F.col(col_name), F.lit(" \t\n\r\f\v"))
        blank = F.col(col_name).isNotNull() & (text == "")
        bad = F.col(col_name).isNotNull() & (text != "") & ~_parses(text, kind)
        aggs += [
            F.count_if(F.col(col_name).isNull()).alias(f"{col_name}__null"),
            F.count_if(blank).alias(f"{col_name}__blank"),
            F.count_if(bad).alias(f"{col_name}__bad"),
        ]
    wide = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col(f"{c}__null").cast("long").alias("n_null"),
            F.col(f"{c}__blank").cast("long").alias("n_blank"),
            F.col(f"{c}__bad").cast("long").alias("n_bad"),
        )
        for c, _ in CAST_CHECKS[table_name]
    ]
    return wide.select(F.inline(F.array(*rows)))

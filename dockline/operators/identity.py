"""Station identity: which source IDs are one physical station, as a Type 2 dimension.

A dock changes its ID (the 2021 renumbering, relocations), its name and its
position, and the feed never says so. Succession is inferred from behaviour: a
new ID that first appears soon after an old one was last seen, close by, and is
the old one's best match while the old one is also its best match. Chains of
such links are walked into versions of one durable station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import EARTH_RADIUS_M, epoch_seconds, haversine, round_half_away
from dockline.operators.medians import median_from_counts

# Area rules, first match wins (case matters): ID prefixes, then legacy docks west of the line.
HOBOKEN_PREFIX = "HB"
JERSEY_CITY_PREFIX = "JC"
LEGACY_JERSEY_CITY_WEST_OF_LNG = -74.025
# Lower-cased name fragments that mark operations sites rather than public docks.
NON_PUBLIC_NAME_PARTS = ("depot", "warehouse")


def trip_endpoints(stg: DataFrame, *also: str) -> DataFrame:
    """One sighting per trip end that carries a station ID (bad trips included), with ``also`` columns of the trip."""

    def role(name: str, prefix: str, at: str) -> Column:
        return F.struct(
            F.lit(name).alias("role"),
            F.col(f"{prefix}_station_source_id").alias("source_id"),
            F.col(f"{prefix}_station_name").alias("station_name"),
            F.col(at).alias("seen_at"),
            F.col(f"{prefix}_lat").alias("lat"),
            F.col(f"{prefix}_lng").alias("lng"),
        )

    ends = stg.select(
        *also,
        "trip_id",
        "system",
        "coords_are_dock",
        F.inline(F.array(role("start", "start", "started_at"), role("end", "end", "ended_at"))),
    )
    return ends.where(F.col("source_id").isNotNull()).select(
        *also, "trip_id", "role", "system", "source_id", "station_name", "seen_at", "lat", "lng", "coords_are_dock"
    )


def classify_area(source_id: Column, system: Column, lng: Column) -> Column:
    return (
        F.when(source_id.startswith(HOBOKEN_PREFIX), "Hoboken")
        .when(source_id.startswith(JERSEY_CITY_PREFIX), "Jersey City")
        .when((system == "legacy") & (lng < LEGACY_JERSEY_CITY_WEST_OF_LNG), "Jersey City")
        .otherwise("New York")
    )


def flag_public(name: Column) -> Column:
    lowered = F.lower(name)
    hit = F.lit(False)
    for part in NON_PUBLIC_NAME_PARTS:
        hit = hit | lowered.contains(part)
    return ~hit


def sighting_summary(endpoints: DataFrame, *by: str) -> DataFrame:
    """Sightings per (ID, system, name) and ``by``: count, first and last time. A few rows per ID."""
    return endpoints.groupBy(*by, "source_id", "system", "station_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def position_counts(endpoints: DataFrame, *by: str) -> DataFrame:
    """How often each coordinate was reported per ID, axis, ``by`` and whether a dock reported it.

    Latitude and longitude are counted separately: a drifting GPS repeats each
    axis's few hundred values, while (lat, lng) pairs would multiply them.
    """
    per_axis = endpoints.select(
        *by,
        "source_id",
        F.coalesce(F.col("coords_are_dock"), F.lit(False)).alias("dock"),
        F.inline(F.array(
            F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("v")),
            F.struct(F.lit("lng").alias("axis"), F.col("lng").alias("v")),
        )),
    )
    return per_axis.where(F.col("v").isNotNull()).groupBy(*by, "source_id", "axis", "dock", "v").agg(
        F.count(F.lit(1)).alias("c"))


def dock_positions(counts: DataFrame) -> DataFrame:
    """(source_id, lat, lng): medians of what docks reported, or of every sighting where no dock did.

    An ID and axis without dock reports has only other ones, so the best kind present is
    taken and nothing is counted twice.
    """
    group = ["source_id", "axis"]
    best = counts.withColumn("__best", F.max("dock").over(Window.partitionBy(*group))).where("dock = __best")
    hist = best.groupBy(*group, F.col("v").alias("__v")).agg(F.sum("c").alias("__c"))
    med = median_from_counts(hist, group, "m")
    return med.groupBy("source_id").agg(
        *(F.max(F.when(F.col("axis") == axis, F.col("m"))).alias(axis) for axis in ("lat", "lng")))


def merge_summaries(summary: DataFrame) -> DataFrame:
    """Per ID: smallest system, latest name, span and number of sightings, from :func:`sighting_summary` rows."""
    profile = summary.groupBy("source_id").agg(
        F.min("system").alias("system"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n").alias("endpoint_events"),
        F.max(
            F.when(
                F.col("station_name").isNotNull() & F.col("last_seen").isNotNull(),
                F.struct("last_seen", "station_name"),
            )
        ).alias("latest"),
    )
    return profile.select(
        "source_id",
        "system",
        F.col("latest.station_name").alias("station_name"),
        "first_seen",
        "last_seen",
        F.col("endpoint_events").cast("long").alias("endpoint_events"),
    )


def profile_stations(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Station profiles from :func:`sighting_summary` and :func:`position_counts`, made at once or in parts.

    Parts (of a month, say) are added up, so a new part needs no look at earlier trips.
    """
    return merge_summaries(summary).join(dock_positions(counts), "source_id", "left").select(
        "*",
        classify_area(F.col("source_id"), F.col("system"), F.col("lng")).alias("area"),
        flag_public(F.col("station_name")).alias("is_public"),
    )


def station_sources(endpoints: DataFrame) -> DataFrame:
    """Profile of every source ID ever sighted.

    Latest non-null name (at the latest sighting, ties to the greatest name),
    span, sighting count, dock position as the interpolated median of
    dock-reported coordinates (all sightings when there are none), area and
    public flag. Both inputs of the profile are pre-aggregated map-side, so a
    hub dock with a large share of all trips is no larger than any other ID.
    """
    return profile_stations(sighting_summary(endpoints), position_counts(endpoints))


def placeable_stations(sources: DataFrame, min_events: int = 10) -> DataFrame:
    """IDs sighted often enough and with a position, eligible for identity linking."""
    return sources.where((F.col("endpoint_events") >= min_events) & F.col("lat").isNotNull())


def _seconds(ts: Column) -> Column:
    return epoch_seconds(ts)


def succession_candidates(
    placeable: DataFrame,
    max_gap_days: int = 60,
    max_m: float = 150.0,
    box_lat: float = 0.002,
    box_lng: float = 0.003,
) -> DataFrame:
    """Ordered pairs (pred, succ) where succ could be pred renumbered or moved.

    succ first appears after pred was last seen and within ``max_gap_days`` of it
    (exact timestamps), inside the ``box_lat`` x ``box_lng`` degree box and within
    ``max_m`` metres. The band conditions become one equi-join: on grid cells the
    size of the box (a qualifying pair lies in the same or an adjacent cell) and
    on time buckets ``max_gap_days`` long (succ's first sighting falls in pred's
    last-sighting bucket or the next). Only the successor is replicated to its
    3 x 3 cells and only the predecessor to its two buckets, so IDs meet only
    when near in space and in time, and no pair is produced twice.
    """
    window_s = max_gap_days * 86400
    cell_lat = F.floor(F.col("lat") / box_lat)
    cell_lng = F.floor(F.col("lng") / box_lng)
    pred = placeable.select(
        F.col("source_id").alias("pred_id"),
        F.col("lat").alias("a_lat"),
        F.col("lng").alias("a_lng"),
        F.col("last_seen").alias("a_last"),
        cell_lat.alias("cell_lat"),
        cell_lng.alias("cell_lng"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("__dt"),
    ).select("*", (F.floor(_seconds(F.col("a_last")) / window_s) + F.col("__dt")).alias("t_bucket"))
    shifts = F.array(F.lit(-1), F.lit(0), F.lit(1))
    succ = (
        placeable.select(
            F.col("source_id").alias("succ_id"),
            F.col("lat").alias("b_lat"),
            F.col("lng").alias("b_lng"),
            F.col("first_seen").alias("b_first"),
            cell_lat.alias("b_cell_lat"),
            cell_lng.alias("b_cell_lng"),
        )
        .withColumn("dy", F.explode(shifts))
        .withColumn("dx", F.explode(shifts))
        .select(
            "succ_id", "b_lat", "b_lng", "b_first",
            (F.col("b_cell_lat") + F.col("dy")).alias("cell_lat"),
            (F.col("b_cell_lng") + F.col("dx")).alias("cell_lng"),
            F.floor(_seconds(F.col("b_first")) / window_s).alias("t_bucket"),
        )
    )
    pairs = pred.join(succ, ["cell_lat", "cell_lng", "t_bucket"], "inner")
    distance = haversine(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"), EARTH_RADIUS_M)
    within = (
        (F.col("b_first") > F.col("a_last"))
        & (F.col("b_first") <= F.col("a_last") + F.make_dt_interval(days=F.lit(max_gap_days)))
        & (F.abs(F.col("b_lat") - F.col("a_lat")) < box_lat)
        & (F.abs(F.col("b_lng") - F.col("a_lng")) < box_lng)
    )
    return (
        pairs.where(within)
        .select(
            "pred_id",
            "succ_id",
            distance.alias("distance_m"),
            F.datediff(F.col("b_first").cast("date"), F.col("a_last").cast("date")).cast("long").alias("gap_days"),
        )
        .where(F.col("distance_m") <= max_m)
    )


def station_links(candidates: DataFrame) -> DataFrame:
    """Candidate pairs that are the best match of both their predecessor and their successor.

    Both ranks are taken once over the same candidates (by distance, gap days,
    then the other side's ID); a loser does not fall back to its second choice.
    """
    by_pred = Window.partitionBy("pred_id").orderBy("distance_m", "gap_days", "succ_id")
    by_succ = Window.partitionBy("succ_id").orderBy("distance_m", "gap_days", "pred_id")
    ranked = candidates.withColumn("__rp", F.row_number().over(by_pred)).withColumn(
        "__rs", F.row_number().over(by_succ)
    )
    return ranked.where((F.col("__rp") == 1) & (F.col("__rs") == 1)).select(
        "pred_id", "succ_id", "distance_m", "gap_days"
    )


def station_chains(placeable: DataFrame, links: DataFrame) -> DataFrame:
    """Root and version number of every placeable ID, by pointer doubling.

    Each ID points at its predecessor; every round replaces the pointer by the
    pointer's pointer and adds up the hops, so a chain of any length is resolved
    in about log2(length) rounds of small self-joins, each checkpointed to keep
    the plan short. ``done`` marks IDs whose pointer already reached their root.
    Links run forward in time, so there are no cycles; as n IDs need at most
    log2(n) + 1 rounds, more than 64 rounds would prove a cycle and raise.
    """
    parent = links.select(F.col("succ_id").alias("source_id"), F.col("pred_id").alias("anc"))
    successors = parent.select(F.col("source_id").alias("__succ"))
    nodes = (
        placeable.select("source_id")
        .join(parent, "source_id", "left")
        .select(
            "source_id",
            F.coalesce(F.col("anc"), F.col("source_id")).alias("anc"),
            F.when(F.col("anc").isNull(), 0).otherwise(1).cast("long").alias("hops"),
        )
    )
    # an ID is done once its pointer is a root: an ID that succeeds nothing
    nodes = nodes.join(successors, F.col("anc") == F.col("__succ"), "left").select(
        "source_id", "anc", "hops", F.col("__succ").isNull().alias("done")
    ).checkpoint(eager=True)
    for _ in range(65):
        if nodes.where(~F.col("done")).limit(1).count() == 0:
            return nodes.select(
                F.col("anc").alias("root_id"), "source_id", (F.col("hops") + 1).cast("int").alias("version_no")
            )
        up = nodes.select(
            F.col("source_id").alias("p_id"), F.col("anc").alias("p_anc"), F.col("hops").alias("p_hops"),
            F.col("done").alias("p_done"),
        )
        nodes = (
            nodes.join(up, F.col("anc") == F.col("p_id"), "left")
            .select(
                "source_id",
                F.when(F.col("done"), F.col("anc")).otherwise(F.col("p_anc")).alias("anc"),
                F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("p_hops")).alias("hops"),
                (F.col("done") | F.col("p_done")).alias("done"),
            )
            .checkpoint(eager=True)
        )
    raise ValueError("station links form a cycle; succession must run forward in time")


VERSION_ONE_FROM = "1900-01-01 00:00:00"
OPEN_END = "9999-12-31 00:00:00"


def dim_station(chains: DataFrame, sources: DataFrame, links: DataFrame) -> DataFrame:
    """The Type 2 station dimension: one version per placeable source ID.

    ``station_key`` is the dense rank of the chain's root ID and ``station_sk``
    the row number by (root, version). Both windows span the whole dimension,
    which has one row per station ID ever placed - thousands, not trips.
    """
    moved = links.select(F.col("succ_id").alias("source_id"), F.col("distance_m").alias("moved"))
    versions = chains.join(sources, "source_id", "inner").join(moved, "source_id", "left")
    everything = Window.orderBy("root_id", "version_no")
    by_root = Window.partitionBy("root_id").orderBy("version_no")
    next_first = F.lead("first_seen").over(by_root)
    keyed = versions.select(
        F.row_number().over(everything).cast("long").alias("station_sk"),
        F.dense_rank().over(Window.orderBy("root_id")).cast("long").alias("station_key"),
        "version_no",
        "source_id",
        "system",
        "station_name",
        "area",
        "is_public",
        round_half_away(F.col("lat"), 6).alias("lat"),
        round_half_away(F.col("lng"), 6).alias("lng"),
        round_half_away(F.col("moved"), 0).alias("moved_m_from_previous"),
        "first_seen",
        "last_seen",
        "endpoint_events",
        F.when(F.col("version_no") == 1, F.lit(VERSION_ONE_FROM).cast("timestamp_ntz"))
        .otherwise(F.col("first_seen"))
        .alias("valid_from"),
        F.coalesce(next_first, F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        next_first.isNull().alias("is_latest_version"),
    )
    return keyed

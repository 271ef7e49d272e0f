"""Warehouse invariants as jobs that return the offending rows or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def audit_trip_grain(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows, fact rows and trip IDs that repeat in the fact (null counted as a value)."""
    staged = stg.agg(F.count(F.lit(1)).cast("long")).scalar()
    dups = fact.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).cast("long")).scalar()
    return fact.agg(
        staged.alias("staged_rows"), F.count(F.lit(1)).cast("long").alias("fact_rows"), dups.alias("duplicate_trip_ids")
    )


def audit_unflagged_misses(fact: DataFrame) -> DataFrame:
    """Trips without a start version and no flag that explains it."""
    explained = F.coalesce(F.col("is_dockless"), F.lit(False)) | F.coalesce(F.col("is_unresolved_station"), F.lit(False))
    return fact.agg(
        F.count_if(F.col("start_station_sk").isNull() & ~explained)
        .cast("long")
        .alias("unflagged_misses")
    )


def audit_version_overlap(dim: DataFrame) -> DataFrame:
    """Pairs of versions of one station whose half-open validity intervals overlap.

    Stations are first screened in one pass: sorted by start, a version overlaps
    an earlier one exactly when it starts before the latest end seen so far.
    Only stations that fail the screen are paired up, so a correct dimension
    produces no pairs at all.
    """
    earlier = Window.partitionBy("station_key").orderBy("valid_from", "station_sk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    screened = dim.withColumn("__latest_end", F.max("valid_to").over(earlier))
    flagged = screened.where(F.col("valid_from") < F.col("__latest_end")).select("station_key").distinct()
    suspects = dim.join(flagged, "station_key", "left_semi")
    a = suspects.select("station_key", F.col("station_sk").alias("sk_a"), F.col("valid_from").alias("a_from"),
                        F.col("valid_to").alias("a_to"))
    b = suspects.select(F.col("station_key").alias("b_key"), F.col("station_sk").alias("sk_b"),
                        F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"))
    return a.join(
        b,
        (F.col("station_key") == F.col("b_key"))
        & (F.col("sk_a") < F.col("sk_b"))
        & (F.col("a_from") < F.col("b_to"))
        & (F.col("b_from") < F.col("a_to")),
        "inner",
    ).select("station_key", "sk_a", "sk_b")


def _consecutive_versions(dim: DataFrame) -> DataFrame:
    """Each version beside its predecessor (version_no n-1) of the same station."""
    prev = Window.partitionBy("station_key").orderBy("version_no")
    return dim.select(
        "*",
        F.lag("version_no").over(prev).alias("prev_version_no"),
        F.lag("source_id").over(prev).alias("prev_source_id"),
        F.lag("station_name").over(prev).alias("prev_name"),
        F.lag("system").over(prev).alias("prev_system"),
    ).where(F.col("prev_version_no") == F.col("version_no") - 1)


def audit_name_agreement(dim: DataFrame) -> DataFrame:
    """Of the legacy-to-current successions, how many kept their station name."""
    pairs = _consecutive_versions(dim).where((F.col("prev_system") == "legacy") & (F.col("system") == "current"))
    agg = pairs.agg(
        F.count(F.lit(1)).cast("long").alias("migration_links"),
        F.count_if(F.col("prev_name") == F.col("station_name")).cast("long").alias("same_name"),
    )
    return agg.select(
        "migration_links",
        "same_name",
        F.try_divide(F.col("same_name").cast("double"), F.col("migration_links").cast("double")).alias("share_same"),
    )


def station_lineage(dim: DataFrame) -> DataFrame:
    """Per durable station: source IDs in version order, version count and latest name."""
    return dim.groupBy("station_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("version_no", "source_id"))), lambda s: s["source_id"]).alias(
            "source_ids"
        ),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.max_by("station_name", "version_no").alias("latest_name"),
    )


def station_renames(dim: DataFrame) -> DataFrame:
    """Each change of name between consecutive versions of one station."""
    pairs = _consecutive_versions(dim).where(~F.col("prev_name").eqNullSafe(F.col("station_name")))
    return pairs.select(
        "station_key",
        "version_no",
        F.col("prev_source_id").alias("old_source_id"),
        F.col("source_id").alias("new_source_id"),
        F.col("prev_name").alias("old_name"),
        F.col("station_name").alias("new_name"),
        F.col("valid_from").alias("renamed_at"),
        F.col("moved_m_from_previous").alias("moved_m"),
    )

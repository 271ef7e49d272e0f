"""Job entry points: each takes a SparkSession and a raw input folder and returns a DataFrame.

Jobs over the warehouse read the stored models (building them first when the
inputs or the code changed); ingest jobs read the landing listings directly.
Small reports are returned ordered; large results are left unordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import approx, identity, staging, weather
from dockline.plans import analyses, audits, dashboard, incremental, planning, reports, sensitivity
from dockline.plans.warehouse import Warehouse, new_run_id
from dockline.session import work_folder
from dockline.sources import archived_rides, archives, export_csv, load_table, read_raw, records, save_table

# ---- staging -------------------------------------------------------------------------------


def stage_legacy_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Legacy-layout rows normalised to staged trips with synthetic trip IDs."""
    return staging.stage_legacy_trips(read_raw(spark, raw_dir, "legacy_rides"))


def stage_current_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current-layout rows normalised to staged trips, one copy per ride."""
    return staging.stage_current_trips(read_raw(spark, raw_dir, "current_rides"))


def stg_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored staged trips table (both layouts)."""
    return Warehouse(spark, raw_dir).stg_trips()


def republished_rides(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rides published in more than one file, and the copy staging keeps."""
    return staging.republished_rides(read_raw(spark, raw_dir, "current_rides"))


def raw_cast_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nulls, blanks and unparseable values of every typed raw column."""
    return staging.raw_cast_audit("legacy_rides", read_raw(spark, raw_dir, "legacy_rides")).unionByName(
        staging.raw_cast_audit("current_rides", read_raw(spark, raw_dir, "current_rides"))
    )


def stg_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored staged daily weather (latest fetch)."""
    return Warehouse(spark, raw_dir).stg_weather()


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored date dimension."""
    return Warehouse(spark, raw_dir).dim_date()


def _landing_folder(spark: SparkSession, raw_dir: str) -> str:
    return f"{work_folder(spark, raw_dir)}/landing/{new_run_id()}"


# ---- weather ingest ------------------------------------------------------------------------


def flatten_weather_payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every fetched payload as one row per day."""
    return weather.flatten_weather_payloads(read_raw(spark, raw_dir, "weather_payloads")).drop("fetched_at")


def land_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest fetch's daily rows, landed as ``weather.csv`` in a new landing folder."""
    rows = weather.land_weather(read_raw(spark, raw_dir, "weather_payloads"))
    export_csv(rows.orderBy("time"), f"{_landing_folder(spark, raw_dir)}/weather.csv")
    return rows


def merge_weather_fetches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored daily weather after merging all fetches into it by date, the newest one winning."""
    folder = f"{work_folder(spark, raw_dir)}/weather/{new_run_id()}"
    save_table(weather.merge_weather_fetches(read_raw(spark, raw_dir, "weather_payloads")), folder)
    return load_table(spark, folder).drop("fetched_at")


# ---- station identity ----------------------------------------------------------------------


def trip_endpoints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every station ID sighting at a trip start or end."""
    return identity.trip_endpoints(Warehouse(spark, raw_dir).stg_trips())


def station_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored profile of every station ID."""
    return Warehouse(spark, raw_dir).station_sources()


def placeable_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station IDs eligible for identity linking."""
    return identity.placeable_stations(Warehouse(spark, raw_dir).station_sources())


def succession_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of IDs where the second could succeed the first."""
    return identity.succession_candidates(identity.placeable_stations(Warehouse(spark, raw_dir).station_sources()))


def station_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The one-to-one succession links."""
    return Warehouse(spark, raw_dir).station_links()


def station_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Root and version number of every placeable ID."""
    return Warehouse(spark, raw_dir).station_chains()


def dim_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored Type 2 station dimension (validity bounds as stored timestamps)."""
    return Warehouse(spark, raw_dir).dim_station()


def station_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each physical station's source IDs in version order and its latest name."""
    return audits.station_lineage(Warehouse(spark, raw_dir).dim_station())


def station_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of the New Jersey stations whose identity changed."""
    return reports.station_history(Warehouse(spark, raw_dir).dim_station())


def station_renames(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each change of name between consecutive versions of a station."""
    return audits.station_renames(Warehouse(spark, raw_dir).dim_station())


def audit_version_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Versions of one station whose validity intervals overlap (none in a correct build)."""
    return audits.audit_version_overlap(Warehouse(spark, raw_dir).dim_station())


def audit_name_agreement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many legacy-to-current successions kept their station name."""
    return audits.audit_name_agreement(Warehouse(spark, raw_dir).dim_station())


def continuous_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Jersey City stations open by January 2019 and still running in December 2024."""
    return reports.continuous_cohort(Warehouse(spark, raw_dir).dim_station())


# ---- trip fact and reports -----------------------------------------------------------------


def fct_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored trip fact."""
    return Warehouse(spark, raw_dir).fct_trips()


def reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source layout: staged and fact rows and what each quality flag marks."""
    wh = Warehouse(spark, raw_dir)
    return reports.reconciliation(wh.stg_trips(), wh.fct_trips())


def audit_trip_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged and fact row counts and repeated trip IDs."""
    wh = Warehouse(spark, raw_dir)
    return audits.audit_trip_grain(wh.stg_trips(), wh.fct_trips())


def audit_unflagged_misses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips without a start version and without a flag explaining it."""
    return audits.audit_unflagged_misses(Warehouse(spark, raw_dir).fct_trips())


def like_for_like_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly valid trips three ways, with indices on the first year."""
    wh = Warehouse(spark, raw_dir)
    return reports.like_for_like_growth(wh.fct_trips(), wh.dim_station())


def growth_indices_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The growth indices in long form with chart labels."""
    return dashboard.growth_indices_long(like_for_like_growth(spark, raw_dir))


def daily_trip_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid trips per calendar day with the day's weather."""
    wh = Warehouse(spark, raw_dir)
    return reports.daily_trip_counts(wh.trip_counts(), wh.dim_date())


def matched_weather_cells(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wet and dry days matched within year, month and weekday class."""
    return reports.matched_weather_cells(daily_trip_counts(spark, raw_dir))


def temperature_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dry-day ridership against its month, by 5 degree band of maximum temperature."""
    return reports.temperature_bins(daily_trip_counts(spark, raw_dir))


def weather_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rain effect, then one row per temperature band."""
    return reports.weather_effect(daily_trip_counts(spark, raw_dir))


def weather_effect_by_area(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The matched rain effect per start area."""
    wh = Warehouse(spark, raw_dir)
    return analyses.weather_effect_by_area(wh.fct_trips(), wh.dim_date())


def weather_effect_by_hour_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The matched rain effect per start-hour band (morning peak, midday, evening peak, night)."""
    wh = Warehouse(spark, raw_dir)
    return analyses.weather_effect_by_hour_band(wh.fct_trips(), wh.dim_date())


def rain_effect_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rain effect as a fixed-effects regression slope."""
    return analyses.rain_effect_regression(daily_trip_counts(spark, raw_dir))


def commuter_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New Jersey stations that fill or drain most on weekday mornings."""
    wh = Warehouse(spark, raw_dir)
    return reports.commuter_flows(wh.fct_trips(), wh.dim_station())


def station_outages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaps of 14 or more days without departures at New Jersey stations."""
    wh = Warehouse(spark, raw_dir)
    return reports.station_outages(wh.trip_counts(), wh.dim_station())


def rider_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly rider and bike mix with median minutes and km per bike type."""
    return reports.rider_mix(Warehouse(spark, raw_dir).fct_trips())


def monthly_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly valid trips, Jersey City trips, casual share and trip-weighted weather."""
    wh = Warehouse(spark, raw_dir)
    return dashboard.monthly_trips(wh.trip_counts(), wh.dim_date())


def hourly_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips by year, day type and start hour, with trips per observed day."""
    wh = Warehouse(spark, raw_dir)
    return dashboard.hourly_profile(wh.trip_counts(), wh.dim_date())


def station_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest version of every placed station with all-time and 2024 departures."""
    wh = Warehouse(spark, raw_dir)
    return dashboard.station_totals(wh.trip_counts(), wh.dim_station())


def headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The dashboard's headline figures in one row."""
    return dashboard.headline_kpis(
        like_for_like_growth(spark, raw_dir), station_totals(spark, raw_dir), monthly_trips(spark, raw_dir)
    )


def station_hourly_net_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekday net flow per station and start hour, per average weekday."""
    return analyses.station_hourly_net_flow(Warehouse(spark, raw_dir).fct_trips())


def monthly_rider_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly rider and bike mix with median minutes per bike type."""
    return analyses.monthly_rider_mix(Warehouse(spark, raw_dir).fct_trips())


def station_activity_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each station's first and last active day, active days and longest gap."""
    return analyses.station_activity_span(Warehouse(spark, raw_dir).trip_counts())


def duration_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bad durations by start year and layout."""
    return analyses.duration_quality(Warehouse(spark, raw_dir).stg_trips())


def monthly_quality_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality flag counts per start month and layout."""
    return analyses.monthly_quality_flags(Warehouse(spark, raw_dir).fct_trips())


def unresolved_station_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station IDs that trips carry but no version matched, with the reason."""
    wh = Warehouse(spark, raw_dir)
    return analyses.unresolved_station_ids(wh.stg_trips(), wh.dim_station())


def station_daily_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid departures and arrivals per station and day."""
    return analyses.station_daily_flows(Warehouse(spark, raw_dir).fct_trips())


def od_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly trips and mean duration per origin and destination station."""
    return analyses.od_matrix(Warehouse(spark, raw_dir).fct_trips())


def area_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly trips between areas and each flow's share of the year."""
    return analyses.area_flows(Warehouse(spark, raw_dir).fct_trips())


def station_version_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid departures and arrivals per station version."""
    wh = Warehouse(spark, raw_dir)
    return analyses.station_version_trips(wh.fct_trips(), wh.dim_station())


def dockless_share_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly share of current-layout trips without a dock at one end, per bike type."""
    return analyses.dockless_share_by_month(Warehouse(spark, raw_dir).stg_trips())


# ---- approximate statistics ----------------------------------------------------------------


def approx_dock_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dock positions by approximate medians, with exact sighting counts."""
    return approx.approx_dock_positions(identity.trip_endpoints(Warehouse(spark, raw_dir).stg_trips()))


def approx_monthly_bikes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct legacy bikes in use per month."""
    return approx.approx_monthly_bikes(read_raw(spark, raw_dir, "legacy_rides"))


def approx_rider_mix_medians(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly median trip minutes per bike type from quantile sketches."""
    return approx.approx_rider_mix_medians(Warehouse(spark, raw_dir).fct_trips())


def upsert_fact_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact built without the latest file month, with that month merged in."""
    return incremental.upsert_fact_by_month(
        spark,
        read_raw(spark, raw_dir, "legacy_rides"),
        read_raw(spark, raw_dir, "current_rides"),
        f"{work_folder(spark, raw_dir)}/incremental/{new_run_id()}",
    )


# ---- streaming ---------------------------------------------------------------------------


def _ride_streams(spark: SparkSession, raw_dir: str) -> "RideStreams":
    from dockline.plans.warehouse import CODE_VERSION
    from dockline.session import work_folder
    from dockline.streaming.rides import RideStreams, state_key

    # one state folder per input and library version: a later call resumes from its checkpoint
    state = f"{CODE_VERSION}-{state_key(spark, raw_dir)}"
    streams = RideStreams(spark, raw_dir, f"{work_folder(spark, raw_dir)}/streams/{state}")
    streams.run()
    return streams


def stream_stage_current_rides(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged current rides maintained from the ride files as a stream (resumes from its checkpoint)."""
    return _ride_streams(spark, raw_dir).staged_current()


def stream_daily_trip_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged trips per start date and layout, maintained from the streamed ride files."""
    return _ride_streams(spark, raw_dir).daily_counts()


def stream_station_sightings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station ID profiles (span, sightings, latest name) maintained from the streamed ride files."""
    return _ride_streams(spark, raw_dir).profiles()


# ---- trip ingest ---------------------------------------------------------------------------


def select_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trip archives of 2019-2024 in the bucket listing, by name alone."""
    return archives.select_archives(read_raw(spark, raw_dir, "trip_archives"))


def pending_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Archives whose month is not landed yet, one per month."""
    return archives.pending_archives(
        archives.select_archives(read_raw(spark, raw_dir, "trip_archives")), read_raw(spark, raw_dir, "landed_files")
    )


def check_archive_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether every pending archive holds exactly one trip CSV."""
    listing = read_raw(spark, raw_dir, "trip_archives")
    pending = pending_archives(spark, raw_dir)
    return archives.check_archive_members(pending, listing).drop("__header")


def route_by_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Layout and destination of each pending archive, from its CSV header."""
    listing = read_raw(spark, raw_dir, "trip_archives")
    return archives.route_by_header(archives.check_archive_members(pending_archives(spark, raw_dir), listing))


def header_layout_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Layout, missing columns and column order of every CSV header in the listing."""
    return archives.header_layout_audit(read_raw(spark, raw_dir, "trip_archives"))


def landing_month_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month of 2019-2024: landed, pending or missing."""
    return archives.landing_month_coverage(
        spark, read_raw(spark, raw_dir, "trip_archives"), read_raw(spark, raw_dir, "landed_files")
    )


def land_trip_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land every pending month in a new landing folder (fails on a bad archive or header, before landing any)."""
    return land_trip_archives_into(spark, raw_dir, _landing_folder(spark, raw_dir))


def land_trip_archives_into(spark: SparkSession, raw_dir: str, landing_root: str, archive_root: str | None = None) -> DataFrame:
    """Land pending months in ``landing_root``, from ``archive_objects`` or from zip files under ``archive_root``.

    Months recorded as landed - in the listing's landed_files or by an earlier
    run into the same landing folder - are skipped, so a rerun resumes.
    """
    landed = read_raw(spark, raw_dir, "landed_files")
    landed = landed.unionByName(archives.landed_record(spark, landing_root, landed))
    plan = archives.landing_plan(read_raw(spark, raw_dir, "trip_archives"), landed)
    return archives.land_archives(spark, plan, archive_root or read_raw(spark, raw_dir, "archive_objects"), landing_root)


def ingest_years(spark: SparkSession, raw_dir: str, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Land the trip files of ``years`` and their span of daily weather in a new folder; how many records each file has."""
    folder = _landing_folder(spark, raw_dir)
    nothing = read_raw(spark, raw_dir, "landed_files").limit(0)
    plan = archives.landing_plan(read_raw(spark, raw_dir, "trip_archives"), nothing, years)
    landed = archives.land_archives(spark, plan, read_raw(spark, raw_dir, "archive_objects"), folder)
    days = weather.land_weather(read_raw(spark, raw_dir, "weather_payloads")).where(
        F.col("time").between(f"{min(years)}-01-01", f"{max(years)}-12-31"))
    export_csv(days.orderBy("time"), f"{folder}/weather.csv")
    files = landed.select(F.concat(F.lit("trips/"), "layout", F.lit("/"), "file_name").alias("file_name"), F.col("key").alias("source_key"))
    files = files.union(spark.createDataFrame([("weather.csv", None)], files.schema))
    counts = records.record_counts(spark, [f"{folder}/weather.csv", f"{folder}/trips/*/*.csv"] if plan.head(1) else f"{folder}/weather.csv")
    return files.join(counts, F.col("path").endswith(F.concat(F.lit("/"), F.col("file_name"))), "left").select(
        "file_name", "source_key", F.coalesce("records", F.lit(0)).alias("records"))


def _new_rides(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """The legacy and current ride rows of every archive that is still to be landed."""
    plan = archives.landing_plan(read_raw(spark, raw_dir, "trip_archives"), read_raw(spark, raw_dir, "landed_files"))
    folder = f"{work_folder(spark, raw_dir)}/archived/{new_run_id()}"
    save_table(archived_rides.read_archived_rides(plan, read_raw(spark, raw_dir, "archive_objects")), folder)
    rides = load_table(spark, folder)
    return archived_rides.rides_of(rides, "legacy"), archived_rides.rides_of(rides, "current")


def stage_new_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged trips of every archive that is still to be landed, read from the archives themselves."""
    return staging.stg_trips(*_new_rides(spark, raw_dir))


def monthly_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load newly published archives into a standing fact of the landed files; each month's valid trips before and after."""
    landed = read_raw(spark, raw_dir, "landed_files").select("file_name").distinct()
    old = [read_raw(spark, raw_dir, name).join(landed, "file_name", "left_semi") for name in ("legacy_rides", "current_rides")]
    new = _new_rides(spark, raw_dir)
    land_trip_archives(spark, raw_dir)
    fact = incremental.StandingFact(spark, f"{work_folder(spark, raw_dir)}/standing/{new_run_id()}")
    fact.add(*old)
    before = incremental.valid_by_month(fact.fct_trips())
    fact.add(*new)
    return incremental.compare_months(before, incremental.valid_by_month(fact.fct_trips()))


# ---- planning ------------------------------------------------------------------------------


def station_daily_swing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight, per day."""
    return planning.station_daily_swing(Warehouse(spark, raw_dir).fct_trips())


def peak_bikes_out(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The most bikes out at one moment of each day."""
    return planning.peak_bikes_out(Warehouse(spark, raw_dir).fct_trips())


def headline_intervals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """95 % intervals for the rain effect and the like-for-like growth."""
    wh = Warehouse(spark, raw_dir)
    return sensitivity.headline_intervals(matched_weather_cells(spark, raw_dir), reports.continuous_cohort(wh.dim_station()), wh.trip_counts())


def identity_limits_sweep(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Like-for-like growth under nine pairs of limits on linking station IDs."""
    wh = Warehouse(spark, raw_dir)
    return sensitivity.identity_limits_sweep(wh.stg_trips(), wh.station_sources(), f"{work_folder(spark, raw_dir)}/sweep/{new_run_id()}")


def station_pair_reroutes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips between two stations that were both renumbered since, with their current IDs."""
    wh = Warehouse(spark, raw_dir)
    return planning.station_pair_reroutes(wh.fct_trips(), wh.dim_station())


def bike_relocations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bikes that were moved between stations without a ride."""
    rides = staging.number_legacy(read_raw(spark, raw_dir, "legacy_rides"))
    return planning.bike_relocations(rides, Warehouse(spark, raw_dir).fct_trips().where("system = 'legacy'"))


def stable_station_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Station keys carried over from the build before the latest month's files."""
    legacy, current = read_raw(spark, raw_dir, "legacy_rides"), read_raw(spark, raw_dir, "current_rides")
    latest = F.lit(incremental.latest_file_month(legacy, current))
    folder = f"{work_folder(spark, raw_dir)}/earlier/{new_run_id()}"
    save_table(staging.stg_trips(*[rides.where(~incremental.file_month_of(rides).eqNullSafe(latest))
                                   for rides in (legacy, current)]), f"{folder}/stg_trips")
    old = incremental.rebuild_identity(load_table(spark, f"{folder}/stg_trips"), folder, spark)
    return planning.stable_station_keys(old, Warehouse(spark, raw_dir).dim_station())


def ridership_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each day's trips in the latest year, predicted from calendar, weather and earlier years."""
    days = Warehouse(spark, raw_dir).dim_date().select("date_key", "iso_dow", "precip_mm")
    return planning.ridership_forecast(daily_trip_counts(spark, raw_dir).join(days, "date_key"))


def validate_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the warehouse holds its end-to-end invariants, one row per check."""
    return planning.validate_warehouse(
        audit_trip_grain(spark, raw_dir), audit_version_overlap(spark, raw_dir), audit_unflagged_misses(spark, raw_dir),
        audit_name_agreement(spark, raw_dir), like_for_like_growth(spark, raw_dir), weather_effect(spark, raw_dir))


# ---- entry points ----------------------------------------------------------------------------

REPORTS = (
    "reconciliation",
    "station_history",
    "like_for_like_growth",
    "weather_effect",
    "commuter_flows",
    "station_outages",
    "rider_mix",
)


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild every model from the raw inputs and write the seven reports as CSV.

    Returns one row per table and report with its row count.
    """
    wh = Warehouse(spark, raw_dir)
    counts = wh.build(count=True)
    rows = [(name, "table", int(n)) for name, n in counts.items()]
    for name in REPORTS:
        df = globals()[name](spark, raw_dir)
        export_csv(df, wh.report_path(name))
        rows.append((name, "report", spark.read.option("header", True).csv(wh.report_path(name)).count()))
    return spark.createDataFrame(rows, "name string, kind string, row_count long")


DASHBOARD_FILES = (
    ("monthly_trips.csv", "monthly_trips"),
    ("hourly_profile.csv", "hourly_profile"),
    ("stations.csv", "station_totals"),
    ("like_for_like_growth.csv", "like_for_like_growth"),
    ("weather_effect.csv", "weather_effect"),
    ("commuter_flows.csv", "commuter_flows"),
    ("rider_mix.csv", "rider_mix"),
)


def export_dashboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the dashboard's extracts and report copies from the stored warehouse.

    Never rebuilds a model that is already stored for these inputs.
    """
    wh = Warehouse(spark, raw_dir)
    out = f"{wh.build_dir}/dashboard/{new_run_id()}"
    rows = []
    for file_name, query in DASHBOARD_FILES:
        df = globals()[query](spark, raw_dir)
        path = f"{out}/{file_name}"
        export_csv(df, path)
        rows.append((file_name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "file_name string, row_count long")


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession")]

"""Trip ingest from the public bucket: choose archives, skip landed months, validate, route, land.

The bucket listing (``trip_archives``: key, size, upload time and each zip
member's name and first line) decides everything before a byte is copied:
which keys are trip archives of wanted years, which months still need landing,
whether each archive holds exactly one trip CSV, and which layout its header
implies. The layout always comes from the header, never from the date.
"""

from __future__ import annotations

import hashlib
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.session import shared_folder
from dockline.sources.tables import CURRENT_HEADER, LEGACY_HEADER

DEFAULT_YEARS = tuple(range(2019, 2025))
DEFAULT_PREFIX = "JC-"
MACOS_METADATA_PREFIX = "__MACOSX"
# Header fields that identify each layout.
LEGACY_MARKER = "tripduration"
CURRENT_MARKER = "ride_id"


def landed_name(month: Column) -> Column:
    return F.concat(F.lit("JC-"), month, F.lit(".csv"))


def select_archives(archives: DataFrame, years=DEFAULT_YEARS, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keys with the prefix, a '.zip' ending and a wanted year right after the prefix.

    Month is the six characters after the prefix. Nothing else is checked, so
    misspelt keys and two keys for one month both stay.
    """
    at = len(prefix) + 1
    key = F.col("key")
    return archives.where(
        key.startswith(prefix) & key.endswith(".zip") & F.substring(key, at, 4).isin(*[str(y) for y in years])
    ).select("key", F.substring(key, at, 6).alias("month"))


def pending_archives(selected: DataFrame, landed: DataFrame) -> DataFrame:
    """Months not landed under either layout, each with its first key in byte order."""
    landed_months = landed.select(F.col("file_name").alias("__landed")).distinct()
    todo = selected.join(landed_months, landed_name(F.col("month")) == F.col("__landed"), "left_anti")
    return todo.groupBy("month").agg(F.min("key").alias("key"))


def _csv_members(members: Column) -> Column:
    return F.filter(
        members,
        lambda m: m["name"].endswith(".csv") & ~m["name"].startswith(MACOS_METADATA_PREFIX),
    )


def check_archive_members(pending: DataFrame, archives: DataFrame) -> DataFrame:
    """Per pending archive: how many trip CSV members it has; ok exactly when one."""
    joined = pending.join(archives.select("key", "members"), "key", "inner")
    csvs = _csv_members(F.col("members"))
    n = F.size(csvs).cast("int")
    return joined.select(
        "month",
        "key",
        n.alias("n_csv_members"),
        F.when(n == 1, csvs[0]["name"]).alias("csv_member"),
        (n == 1).alias("ok"),
        F.when(n == 1, csvs[0]["header"]).alias("__header"),
    )


def header_fields(header: Column) -> Column:
    """Quotes removed, surrounding white space (carriage returns included) stripped, split on ','."""
    cleaned = F.regexp_replace(F.regexp_replace(header, '"', ""), r"^\s+|\s+$", "")
    return F.split(cleaned, ",")


def layout_of(fields: Column) -> Column:
    return (
        F.when(F.array_contains(fields, LEGACY_MARKER), "legacy")
        .when(F.array_contains(fields, CURRENT_MARKER), "current")
        .otherwise(F.lit(None).cast("string"))
    )


def route_by_header(checked: DataFrame) -> DataFrame:
    """Layout and destination of every pending archive with exactly one CSV member."""
    routed = checked.where(F.col("ok")).withColumn("layout", layout_of(header_fields(F.col("__header"))))
    return routed.select(
        "month",
        "key",
        "layout",
        F.when(
            F.col("layout").isNotNull(),
            F.concat(F.lit("trips/"), F.col("layout"), F.lit("/"), landed_name(F.col("month"))),
        ).alias("dest_file"),
    )


def header_layout_audit(archives: DataFrame) -> DataFrame:
    """Every CSV member of every key: implied layout, missing columns and column order."""
    members = archives.select("key", F.explode(_csv_members(F.col("members"))).alias("m"))
    fields = header_fields(F.col("m.header"))
    legacy = F.array(*[F.lit(c) for c in LEGACY_HEADER])
    current = F.array(*[F.lit(c) for c in CURRENT_HEADER])
    with_layout = members.select("key", F.col("m.name").alias("member"), fields.alias("fields")).withColumn(
        "layout", layout_of(F.col("fields"))
    )
    expected = F.when(F.col("layout") == "legacy", legacy).when(F.col("layout") == "current", current)
    present_in_header_order = F.filter(F.col("fields"), lambda f: F.array_contains(F.col("__expected"), f))
    present_in_layout_order = F.filter(F.col("__expected"), lambda c: F.array_contains(F.col("fields"), c))
    return with_layout.withColumn("__expected", expected).select(
        "key",
        "member",
        "layout",
        F.when(F.col("layout").isNotNull(), F.array_sort(F.array_except(F.col("__expected"), F.col("fields")))).alias(
            "missing_columns"
        ),
        F.when(F.col("layout").isNotNull(), present_in_header_order != present_in_layout_order).alias("order_differs"),
    )


def landing_month_coverage(
    spark: SparkSession, archives: DataFrame, landed: DataFrame, first: str = "2019-01-01", last: str = "2024-12-01"
) -> DataFrame:
    """Every month of the window: landed (with its layout), pending, or missing from the listing."""
    months = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
        ).alias("d")
    ).select(F.date_format("d", "yyyyMM").alias("month"))
    landed_by_file = landed.groupBy(F.col("file_name").alias("__file")).agg(F.min("layout").alias("landed_layout"))
    keys = select_archives(archives).groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("n_archive_keys"))
    out = (
        months.join(landed_by_file, landed_name(F.col("month")) == F.col("__file"), "left")
        .join(keys, "month", "left")
        .select("month", "landed_layout", F.coalesce(F.col("n_archive_keys"), F.lit(0)).alias("n_archive_keys"))
    )
    return out.withColumn(
        "status",
        F.when(F.col("landed_layout").isNotNull(), "landed")
        .when(F.col("n_archive_keys") > 0, "pending")
        .otherwise("missing"),
    )


class LandingError(RuntimeError):
    """A pending archive is not a single trip CSV with a known header; nothing was landed."""


def landing_plan(archives: DataFrame, landed: DataFrame, years=DEFAULT_YEARS, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The validated list of months to land: month, key, layout, file_name, member.

    Raises :class:`LandingError` before anything is written when a pending
    archive has no or several CSV members or an unknown header.
    """
    pending = pending_archives(select_archives(archives, years, prefix), landed)
    checked = check_archive_members(pending, archives).withColumn(
        "layout", layout_of(header_fields(F.col("__header")))
    )
    problems = checked.where(~F.col("ok") | F.col("layout").isNull()).select("month", "key", "n_csv_members", "layout")
    bad = problems.collect()  # at most one row per month to land
    if bad:
        detail = "; ".join(f"{r.key} ({r.n_csv_members} CSV members, layout {r.layout})" for r in bad)
        raise LandingError(f"refusing to land: {detail}")
    return checked.select(
        "month", "key", "layout", landed_name(F.col("month")).alias("file_name"), F.col("csv_member").alias("member")
    )


def _contents(stream) -> bytes:
    digest = hashlib.sha256()
    while chunk := stream.read(1 << 20):
        digest.update(chunk)
    return digest.digest()


def _land_member(archive: zipfile.ZipFile, member: str, store: pafs.FileSystem, final: str) -> int:
    """Copy one member unchanged to ``final`` and return its size; only pieces of it are in memory.

    The bytes go to a temporary name unique to this attempt and are then moved into place. A file
    already at the destination (from an interrupted earlier run) is accepted when it holds
    exactly the member's bytes and is otherwise an error; it is never replaced.
    """
    size = archive.getinfo(member).file_size
    if store.get_file_info(final).type != pafs.FileType.NotFound:
        with archive.open(member) as wanted, store.open_input_stream(final) as existing:
            if _contents(wanted) != _contents(existing):
                raise FileExistsError(f"{final} exists with other contents than {member}")
        return size
    folder, name = final.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    with archive.open(member) as source, store.open_output_stream(part) as out:
        while chunk := source.read(1 << 20):
            out.write(chunk)
    store.move(part, final)
    return size


def land_archives(spark: SparkSession, plan: DataFrame, archives: str | DataFrame, landing_root: str) -> DataFrame:
    """Copy each planned CSV member into ``<landing_root>/trips/<layout>/`` and record it.

    ``archives`` is the folder that holds the zip objects by key, or a table of them (key, content).
    One task per archive copies the bytes unchanged. In a folder, only the archive's directory and the
    wanted member are read, piece by piece. The landed files are then appended to
    ``<landing_root>/_landed_files`` so a rerun's plan skips them.
    """
    shared_folder(spark)  # names the folder for checkpoints if nothing did
    folder = archives if isinstance(archives, str) else None

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(landing_root)
        source, base = pafs.FileSystem.from_uri(folder) if folder else (None, None)
        for batch in batches:
            sizes = []
            for row in range(len(batch)):
                key, layout, file_name, member = (batch.column(c)[row].as_py() for c in ("key", "layout", "file_name", "member"))
                held = source.open_input_file(f"{base}/{key}") if folder else pa.BufferReader(batch.column("content")[row].as_buffer())
                with held, zipfile.ZipFile(held) as archive:
                    sizes.append(_land_member(archive, member, store, f"{root}/trips/{layout}/{file_name}"))
            yield batch.select(["month", "key", "layout", "file_name"]).append_column("size_bytes", pa.array(sizes, pa.int64()))

    rows = plan if folder else plan.join(archives.select("key", "content"), "key")
    copied = rows.repartitionByRange(max(plan.count(), 1), "month").mapInArrow(
        copy, "month string, key string, layout string, file_name string, size_bytes long"
    ).checkpoint(eager=True)
    if not folder and copied.count() != plan.count():
        raise LandingError("the table of archives lacks some that are to be landed")
    record = copied.select(
        "layout", "file_name", F.localtimestamp().alias("landed_at"), "size_bytes"
    )
    record.write.mode("append").parquet(f"{landing_root.rstrip('/')}/_landed_files")
    return copied.select("month", "key", "layout", "file_name")


def landed_record(spark: SparkSession, landing_root: str, schema_like: DataFrame) -> DataFrame:
    """Files landed by :func:`land_archives` under ``landing_root`` (empty when none)."""
    path = f"{landing_root.rstrip('/')}/_landed_files"
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema_like.schema)  # nothing landed there yet

"""Reading the landed monthly trip CSVs back as text tables.

A landed file keeps its header and every field as text; nothing is inferred,
so staging's explicit casts decide what is valid. Legacy headers spell
columns with spaces ("start station id"); they are read as the raw tables
name them, with underscores. Current-layout files may list their columns in
another order or leave one out, so files are grouped by header, each group is
scanned with its own header, and the groups are aligned by column name - never
by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.sources.records import parsed, text_lines, whole_records
from dockline.sources.tables import CURRENT_HEADER, LEGACY_HEADER


def _column_name(field: str) -> str:
    return field.strip().replace(" ", "_")


_DIALECT = {"escape": '"', "enforceSchema": "false"}


def read_text_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Header CSV files of one header as all-text columns plus the landed ``file_name``.

    A quoted field may hold line breaks. Files that have such fields are put together from
    their lines, in as many tasks as they have blocks; all others are read by Spark's own reader.
    """
    df = spark.read.option("header", True).option("inferSchema", False).options(**_DIALECT).csv(paths)
    names = [_column_name(c) for c in df.columns]
    lines = text_lines(spark, paths)
    broken = [r.path for r in lines.where("if_out").select("path").distinct().collect()]  # names of files only
    path = F.col("_metadata.file_path")
    whole = df.where(~path.isin(broken)) if broken else df
    renamed = whole.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names, strict=True)],
                           F.col("_metadata.file_name").alias("file_name"))
    if not broken:
        return renamed
    return renamed.unionByName(parsed(whole_records(lines.where(F.col("path").isin(broken))), names, {"escape": '"'}))


def _csv_files(spark: SparkSession, folder: str) -> list[str]:
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    return sorted(r.path for r in listing.collect())


def _header_line(path: str) -> str:
    """The first line of a file, read through Arrow's file systems up to its end."""
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(inner) as stream:
        head = b""
        while b"\n" not in head and (more := stream.read(1 << 16)):
            head += more
    return head.split(b"\n", 1)[0].decode("utf-8-sig")


def read_csv_by_name(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """All CSV files of ``folder`` aligned by column name into ``columns`` (absent ones are null).

    Files sharing a header line are read in one scan with that header; only the
    file list and each file's header line pass through the driver.
    """
    by_header: dict[str, list[str]] = {}
    for path in _csv_files(spark, folder):
        by_header.setdefault(_header_line(path).strip(), []).append(path)
    if not by_header:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*columns, "file_name")))
    parts = [read_text_csv(spark, paths) for paths in by_header.values()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for c in columns:
        if c not in merged.columns:
            merged = merged.withColumn(c, F.lit(None).cast("string"))
    return merged.select(*columns, "file_name")


LEGACY_COLUMNS = tuple(_column_name(c) for c in LEGACY_HEADER)
CURRENT_COLUMNS = CURRENT_HEADER


def read_landed_rides(spark: SparkSession, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """The legacy and current landed trip files as raw text tables."""
    root = landing_root.rstrip("/")
    legacy = read_csv_by_name(spark, f"{root}/trips/legacy", LEGACY_COLUMNS)
    current = read_csv_by_name(spark, f"{root}/trips/current", CURRENT_COLUMNS)
    return legacy, current


def tables_from_landing(spark: SparkSession, landing_root: str, out_dir: str) -> None:
    """Write ``legacy_rides`` and ``current_rides`` Parquet tables from a landing folder.

    The warehouse build reads these tables; every field stays text.
    """
    legacy, current = read_landed_rides(spark, landing_root)
    legacy.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/legacy_rides.parquet")
    current.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/current_rides.parquet")

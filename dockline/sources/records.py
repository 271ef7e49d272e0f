"""CSV records that span lines, found without reading a file in one task.

A line break inside quotes belongs to the record, but whether a line starts inside quotes depends on
everything before it. So each line is taken as a map: given that it starts outside or inside a quoted
field, where does it end? Such maps compose, so every block of a file is read on its own for both cases,
one small row per block settles which case holds, and only the lines of broken records are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The rest of a quoted field up to its closing quote; a doubled quote is a character of the field.
_REST = r'[^"]*+(?:""[^"]*+)*+"(?=,|\r?$)'


def text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(path, block, at, line, if_out, if_in): each line, and whether it ends inside quotes if it starts outside or inside."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    left_open = lambda text: F.regexp_replace(text, '(?:^|,)"' + _REST, "").rlike('(?:^|,)"')
    closes = F.col("line").rlike("^" + _REST)
    return lines.withColumn("if_out", left_open(F.col("line"))).withColumn(
        "if_in", ~closes | left_open(F.regexp_replace("line", "^" + _REST, "")))


def _composed(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Turn each row's map into that of its group up to and with the row; ``was_out`` and ``was_in`` leave the row out."""
    window = Window.partitionBy(*group).orderBy(order)
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    # A row either fixes where it ends, whatever came before, or keeps the side, or changes it.
    flips = F.sum((F.col("if_out") & ~F.col("if_in")).cast("int")).over(so_far)
    fixed = F.when(F.col("if_out") == F.col("if_in"), F.struct(F.col("if_out").alias("inside"), F.col("__flips").alias("flips")))
    rows = rows.withColumn("__flips", flips).withColumn("__fixed", F.last(fixed, ignorenulls=True).over(so_far))
    odd = (F.col("__flips") - F.coalesce(F.col("__fixed.flips"), F.lit(0))) % 2 == 1
    for side, start in (("out", False), ("in", True)):
        rows = rows.withColumn(f"if_{side}", F.coalesce(F.col("__fixed.inside"), F.lit(start)) != odd)
        rows = rows.withColumn(f"was_{side}", F.coalesce(F.lag(f"if_{side}").over(window), F.lit(start)))
    return rows.drop("__flips", "__fixed")


def whole_records(lines: DataFrame) -> DataFrame:
    """(path, record_no, record) of the files in ``lines``, numbered from 1; a quote that is never closed fails the job."""
    lines = _composed(lines, ["path", "block"], "at")
    begun = lambda was: F.count_if(~F.col(was))
    blocks = _composed(lines.groupBy("path", "block").agg(
        F.max_by("if_out", "at").alias("if_out"), F.max_by("if_in", "at").alias("if_in"),
        begun("was_out").alias("n_out"), begun("was_in").alias("n_in")), ["path"], "block")
    here = F.when(F.col("was_out"), F.col("n_in")).otherwise(F.col("n_out"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", F.col("was_out").alias("inside"), F.coalesce(F.sum(here).over(earlier), F.lit(0)).alias("before"))
    of_case = lambda name: F.when(F.col("inside"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = (lines.join(blocks, ["path", "block"]).withColumn("continues", of_case("was")).withColumn("open", of_case("if"))
              .withColumn("record_no", F.col("before") + F.count_if(~F.col("continues")).over(so_far)))
    alone = ~F.col("continues") & ~F.col("open")
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "line", "open")))
    joined = placed.where(~alone).groupBy("path", "record_no").agg(parts.alias("parts")).select("path", "record_no", F.when(
        F.element_at("parts", -1)["open"], F.raise_error(F.concat(F.lit("a quoted field is never closed in "), F.col("path")))).otherwise(
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n")).alias("record"))
    return placed.where(alone).select("path", "record_no", F.col("line").alias("record")).unionByName(joined)


def parsed(records: DataFrame, names: list[str], options: dict[str, str]) -> DataFrame:
    """The fields of each record but the first of its file (the header), all as text; blank records are left out."""
    text = F.regexp_replace("record", r"\r$", "")
    schema = ", ".join(f"`{n}` string" for n in names)
    return (records.where("record_no > 1").where(F.trim(text) != "")
            .select(F.from_csv(text, schema, options).alias("fields"), F.element_at(F.split("path", "/"), -1).alias("file_name"))
            .select("fields.*", "file_name"))


def record_counts(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(path, records): the records below each CSV file's header; empty lines do not count."""
    found = whole_records(text_lines(spark, paths)).where("record_no > 1").where(F.regexp_replace("record", r"\r$", "") != "")
    return found.groupBy("path").agg(F.count("*").alias("records"))

"""Ride rows read straight out of zipped trip files, whatever their quoting and column order."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.sources.tables import CURRENT_HEADER, LEGACY_HEADER

COLUMNS = {layout: [name.replace(" ", "_") for name in header]
           for layout, header in (("legacy", LEGACY_HEADER), ("current", CURRENT_HEADER))}
_ROWS = 20_000


def _records(content: bytes, member: str, columns: list[str]) -> Iterator[list[str | None]]:
    """The member's records in the order of ``columns``; empty fields and absent columns are null."""
    csv.field_size_limit(2**31 - 1)
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as raw:
        lines = csv.reader(io.TextIOWrapper(raw, "utf-8", newline=""), strict=True)
        header = [name.strip().replace(" ", "_") for name in next(lines)]
        at = [header.index(c) if c in header else None for c in columns]
        for record in lines:
            if not record:
                continue
            if len(record) != len(header):
                raise ValueError(f"{member}, line {lines.line_num}: {len(record)} fields, expected {len(header)}")
            yield [None if i is None else record[i] or None for i in at]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            content, member, layout, file_name = (column[i].as_py() for column in batch.columns)
            for rows in batched(_records(content, member, COLUMNS[layout]), _ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([layout] * len(rows)), pa.array([file_name] * len(rows)), pa.array(rows, pa.list_(pa.string()))],
                    ["layout", "file_name", "fields"])


def read_archived_rides(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """(layout, file_name, fields) for every record of the archives in a landing ``plan``.

    ``objects`` (key, content) holds the archives. Each is read by one task, which passes its rows
    on in batches. A record with more or fewer fields than its header fails the job.
    """
    # A planned archive that the table lacks fails the job instead of leaving out its rides.
    content = F.coalesce("content", F.raise_error(F.concat(F.lit("no content for "), F.col("key"))))
    archives = plan.join(objects, "key", "left").select(content.alias("content"), "member", "layout", "file_name")
    return archives.repartitionByRange(max(1, plan.count()), "file_name").mapInArrow(
        _read, "layout string, file_name string, fields array<string>")


def rides_of(records: DataFrame, layout: str) -> DataFrame:
    """The records of one layout as a raw ride table."""
    return records.where(F.col("layout") == layout).select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(COLUMNS[layout])], "file_name")

"""CSV files whose quoted fields hold line breaks, against Python's csv module. All rows are made up for the test."""

import csv
import random

import pytest

from dockline.sources import landing


def write_csv(path, rows, end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows(rows)


def test_a_name_with_a_line_break_stays_one_record(spark, tmp_path):
    write_csv(tmp_path / "JC-202102.csv", [["ride_id", "start station name"], ["R1", "Hub\neast"], ["R2", "plain"]])
    write_csv(tmp_path / "JC-202103.csv", [["ride_id", "start station name"], ["R3", "other"]])
    got = landing.read_text_csv(spark, f"file://{tmp_path}").collect()
    assert {tuple(r) for r in got} == {("R1", "Hub\neast", "JC-202102.csv"), ("R2", "plain", "JC-202102.csv"), ("R3", "other", "JC-202103.csv")}


@pytest.mark.parametrize("seed", range(3))
def test_one_file_in_many_blocks_equals_the_csv_module(spark, tmp_path, seed):
    pick = random.Random(seed)
    parts = ["a", "é", '"', '""', ",", "\n", "\r\n", "\n\n", " ", "x" * 40, '",', '"\n"']
    field = lambda: "".join(pick.choice(parts) for _ in range(pick.randrange(1, 7))) if pick.random() < 0.4 else pick.choice(["plain", "b c"])
    rows = [[str(i), field(), field()] for i in range(1500)]
    rows[700][1] = "long\n" * 3000  # longer than several blocks
    write_csv(tmp_path / "rides.csv", [["id", "a", "b"], *rows], "\n" if seed else "\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = landing.read_text_csv(spark, f"file://{tmp_path}/rides.csv")
        got = sorted((tuple(r)[:3] for r in df.collect()), key=lambda r: int(r[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [tuple(r) for r in rows]


def test_an_unclosed_quote_fails(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('id,a\n1,"open\n2,b\n')
    with pytest.raises(Exception, match="never closed"):
        landing.read_text_csv(spark, f"file://{tmp_path}").collect()

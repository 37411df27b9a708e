"""Stored tables of pairs and daily audiences after batches of log files in any order, with stops and repeated offers."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from clicktally.plans import audiences, pairtable
from clicktally.plans.compare import diff
from clicktally.plans.reference_sql import reference_sql
from tests.conftest import log_table


def made_up_files(spark):
    """Five small files with the same few seconds in all of them, around midnight; clicks are made up."""
    rng = random.Random(4)
    lines = None
    for f in range(5):
        texts = [f"2026-03-0{1 + s // 4} {'23:59:5' + str(6 + s) if s < 4 else '00:00:0' + str(s - 4)},{rng.choice(['1', '2', '007', '7', '-3', 'guest'])},0,1,0,k"
                 for s in (rng.randrange(8) for _ in range(25))]
        table = log_table(spark, [*texts, texts[0], "bad,5,0,1,0,k"], f"logs/h/{f}.log", f"2026-03-0{3 + f} 00:00:00")
        lines = table if lines is None else lines.unionByName(table)
    return lines.checkpoint()


def wanted(spark, lines, workdir, name):
    lines.coalesce(1).write.parquet(f"{workdir}/lines")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW activity_lines AS SELECT * FROM '{workdir}/lines/*.parquet'")
    return con.execute(reference_sql(name)).fetchall()


def test_a_batch_is_read_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = made_up_files(spark)
    audiences.refresh_daily_audience(spark, f"{workdir}/audience", lines.mapInArrow(counted, lines.schema), f"{workdir}/bad")
    assert read.value == lines.count()


def test_odd_lines_of_a_batch(spark, workdir):
    """Lines without text, place or landing time, repeated lines, an empty user and a path whose lines are all rejected; all made up."""
    good = "2026-03-01 10:00:00,7,0,1,0,k"
    rows = [("a", 0, good, 1), ("a", 0, good, 1), ("a", None, good, None), ("a", 9, None, 2), ("a", 9, None, 2), ("a", 20, good.replace(",7,", ",,"), 3),
            ("b", 0, "short", 4), ("b", 0, "short", 4), ("b", 6, "", 4), ("b", 7, "no time,7,0,1,0,k", 4)]
    lines = spark.createDataFrame(rows, "path string, offset long, value string, s long").withColumn("file_mtime", F.timestamp_seconds("s")).drop("s")
    table, quarantine = f"{workdir}/audience", f"{workdir}/bad"
    for _ in range(2):
        audiences.refresh_daily_audience(spark, table, lines, quarantine)
    (found,) = audiences.daily_audience(spark, table).withColumn("last_landed", F.unix_seconds("last_landed")).drop("day").collect()
    assert tuple(found) == ("k", 4, 1, 1, 3)
    bad = spark.read.parquet(quarantine).select("path", "offset", "value", "reason").collect()
    assert sorted(map(tuple, bad), key=str) == [
        ("a", 9, None, "bad_time"), ("b", 0, "short", "short"), ("b", 6, "", "short"), ("b", 7, "no time,7,0,1,0,k", "bad_time")]
    assert {p for (p,) in spark.read.parquet(f"{table}/batches").where("kind = 'path'").select("path").collect()} == {"a", "b"}


def test_a_batch_has_one_small_file_per_kind_and_day(spark, workdir):
    pairtable.merge_close_pairs(spark, f"{workdir}/pairs", made_up_files(spark).repartition(8), f"{workdir}/bad")
    folders = [[f for f in files if f.endswith(".parquet")] for _, _, files in os.walk(f"{workdir}/pairs/batches")]
    assert sum(map(bool, folders)) >= 4 and max(map(len, folders)) == 1

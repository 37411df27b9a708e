"""Path-to-path jobs on small text folders written by the tests (all lines made up)."""

import os

import pytest
from pyspark.sql import functions as F

from clicktally.plans import ingest, jobs
from clicktally.sources.textfiles import read_lines, read_text_lines
from tests.conftest import log_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _report_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                out.extend(f.read().split("\n")[:-1])
    return out


def test_text_lines_have_exact_byte_offsets(spark, workdir):
    text = "héllo,1\r\nb\n\nlast line without newline"
    _write(workdir, "in/a.log", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    try:
        rows = sorted((r.offset, r.value) for r in read_text_lines(spark, os.path.join(workdir, "in")).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, off = [], 0
    for line in text.split("\n"):
        want.append((off, line))
        off += len(line.encode("utf-8")) + 1
    assert rows == want


def test_a_line_table_is_known_by_its_files(spark, workdir):
    table = os.path.join(workdir, "landing")
    log_table(spark, ["one", "two"]).write.parquet(table)
    _write(workdir, "raw/a.log", "one\ntwo\n")
    for path in (table, os.path.join(workdir, "raw")):
        assert sorted((r.offset, r.value) for r in read_lines(spark, path).collect()) == [(0, "one"), (4, "two")]


def test_flag_count_job_report_quarantine_and_refusal(spark, workdir):
    _write(workdir, "in/h/d.log", "2024-01-01 00:00:00,1,1,0,0,a\r\n2024-01-01 00:00:01,2,1,1,1,a\nshort,line\n\n")
    out = os.path.join(workdir, "report")
    jobs.flag_count_job(spark, os.path.join(workdir, "in"), out)
    assert _report_lines(out) == ["a,2,1,1\t"]
    q = spark.read.parquet(jobs.quarantine_path(out)).collect()
    assert sorted((r.offset, r.reason) for r in q) == [(61, "short"), (72, "short")]
    with pytest.raises(FileExistsError):
        jobs.flag_count_job(spark, os.path.join(workdir, "in"), out)


def test_word_count_and_pair_job_layouts(spark, workdir):
    _write(workdir, "corpus/a.txt", "b a\tb\n")
    jobs.word_count_job(spark, os.path.join(workdir, "corpus"), os.path.join(workdir, "wc"))
    assert sorted(_report_lines(os.path.join(workdir, "wc"))) == ["a\t1", "b\t2"]
    _write(workdir, "log/x.log", "2024-01-01 00:00:00,10,1,1,0,a\n2024-01-01 00:00:01,9,1,1,0,a\nbad,3,1,1,0,a\n")
    jobs.close_pairs_job(spark, os.path.join(workdir, "log"), os.path.join(workdir, "j1"))
    assert _report_lines(os.path.join(workdir, "j1")) == ["\t2024-01-01 00:00:01,9,10"]
    jobs.close_pairs_directed_job(spark, os.path.join(workdir, "log"), os.path.join(workdir, "j2"))
    assert sorted(_report_lines(os.path.join(workdir, "j2"))) == [
        "2024-01-01 00:00:00,10,9\t", "2024-01-01 00:00:01,9,10\t"]
    bad = spark.read.parquet(jobs.quarantine_path(os.path.join(workdir, "j1"))).collect()
    assert [r.reason for r in bad] == ["bad_time"]


def test_sorted_reports_follow_byte_order(spark, workdir):
    _write(workdir, "c/a.txt", "é a B 9 10 a\n")
    out = os.path.join(workdir, "sorted")
    jobs.sorted_word_report_job(spark, os.path.join(workdir, "c"), out)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    assert _report_lines(out) == ["10\t1", "9\t1", "B\t1", "a\t2", "é\t1"]


def test_roundtrip_keeps_fields(spark, workdir):
    lines = log_table(spark, ["2024-01-01 00:00:00,1,1,0,0,a,extra", "x,y,z,1,2,,tail", "too,short"])
    back = jobs.event_log_text_roundtrip(spark, lines, os.path.join(workdir, "rt"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        [("2024-01-01 00:00:00", "1", "1", "0", "0", "a"), ("x", "y", "z", "1", "2", "")])


def test_log_ingest_reruns_and_resumes(spark, workdir):
    lines = log_table(spark, ["2024-01-01 00:00:00,1,1,0,0,a", "2024-01-01 00:00:01,2,0,1,0,b", "short"])
    doubled = lines.unionByName(lines)
    table = os.path.join(workdir, "events")
    ingest.ingest_lines(spark, doubled.limit(1), table)
    ingest.ingest_lines(spark, doubled, table)
    ingest.ingest_lines(spark, doubled, table)
    got = spark.read.parquet(table)
    assert got.count() == 2 and got.select("path", "offset").distinct().count() == 2
    assert spark.read.parquet(table + "_quarantine").count() == 1


def test_incremental_counts_skip_merged_paths(spark, workdir):
    corpus = spark.createDataFrame(
        [("p1", 0, "a b"), ("p2", 0, "b c"), ("p3", 0, "c c")], "path string, offset bigint, value string")
    state = os.path.join(workdir, "words")
    ingest.merge_word_counts(spark, state, corpus.where("path = 'p1'"))
    ingest.merge_word_counts(spark, state, corpus.where("path in ('p1', 'p2')"))
    ingest.merge_word_counts(spark, state, corpus)
    got = sorted(tuple(r) for r in ingest.current_word_counts(spark, state).collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from clicktally.operators.words import inverted_index
from clicktally.plans.index import look_up, read_index, write_index
from tests.conftest import log_table


def test_look_up_finds_all_places(spark, workdir):
    lines = log_table(spark, ["a b a", "", "é a", " x1 x2 x3"], "one.txt").unionByName(log_table(spark, ["a"], "two.txt"))
    write_index(lines.repartition(3), f"{workdir}/index")
    found = look_up(spark, f"{workdir}/index", ["a", "missing"])
    assert {(r.path, r.n, tuple(map(tuple, r.places))) for r in found.collect()} == {
        ("one.txt", 3, ((0, 0), (0, 2), (7, 1))), ("two.txt", 1, ((0, 0),))}
    assert read_index(spark, f"{workdir}/index").count() == 7
    assert look_up(spark, f"{workdir}/index", []).count() == 0


def test_tokens_are_shuffled_once(spark, capsys):
    lines = log_table(spark, ["a b a"])
    inverted_index(lines, first=F.substring("word", 1, 1)).explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_odd_lines_of_an_index(spark, workdir):
    """Repeated lines, lines without text, place or path, and a blank one; all made up."""
    rows = [("a", 5, "x"), ("a", 5, "x"), ("a", None, "x"), ("a", 0, "y x"), ("b", 0, None), ("b", 1, " "), (None, 0, "x")]
    write_index(spark.createDataFrame(rows, "path string, offset long, value string"), f"{workdir}/index")
    found = {(r.word, r.path, r.n, tuple(map(tuple, r.places))) for r in read_index(spark, f"{workdir}/index").collect()}
    assert found == {("x", "a", 4, ((None, 0), (0, 1), (5, 0), (5, 0))), ("y", "a", 1, ((0, 0),)), ("x", None, 1, ((0, 0),))}


def test_an_index_is_sorted_once(spark, workdir, capsys, monkeypatch):
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda writer, path: writer._df.explain())
    setting = "spark.sql.execution.useObjectHashAggregateExec"
    before = spark.conf.get(setting)
    write_index(log_table(spark, ["a b a"]), f"{workdir}/index")
    plan = capsys.readouterr().out
    assert plan.count("- Sort [") == 1 and "ObjectHashAggregate" not in plan
    assert spark.conf.get(setting) == before

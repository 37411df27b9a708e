from math import isclose, log

from clicktally.operators.words import file_keywords


def test_keywords_of_odd_files(spark):
    """A word of all files, repeated lines, ties, blank and missing text, and lines without a path; all made up."""
    rows = [("a", 0, "the fox fox"), ("a", 0, "the fox fox"), ("a", 9, None), ("b", 0, "the Z \u00e9 fox"), ("c", 0, " \t"), ("d", 0, "the"), (None, 0, "fox Z")]
    found = file_keywords(spark.createDataFrame(rows, "path string, offset long, value string"), k=2).collect()
    want = {("a", 1): ("fox", 4, 4 * log(4 / 3)), ("b", 1): ("\u00e9", 1, log(4)), ("b", 2): ("Z", 1, log(2)), ("a", 2): ("the", 2, 2 * log(4 / 3)),
            ("d", 1): ("the", 1, log(4 / 3)), (None, 1): ("Z", 1, log(2)), (None, 2): ("fox", 1, log(4 / 3))}
    assert len(found) == len(want)
    for r in found:
        word, n, weight = want[r.path, r["rank"]]
        assert (r.word, r.n) == (word, n) and isclose(r.weight, weight)


def test_lines_are_split_into_words_once(spark, capsys):
    file_keywords(spark.createDataFrame([("a", 0, "x")], "path string, offset long, value string")).explain()
    assert capsys.readouterr().out.count("Generate explode") == 1

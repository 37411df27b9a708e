"""Line parsing, flag counts and tokenization on small hand-built inputs (all rows made up)."""

from pyspark.sql import functions as F

from clicktally.functions.ids import canonical_integer, integer_order_key
from clicktally.operators import events, flags, words
from tests.conftest import log_table

FLAG_LINES = [
    "ts,id,f1,f2,f3,key",
    "2024-01-01 00:00:00,1,1,0,0,a",
    "2024-01-01 00:00:01,2,1,1,1,a\r",
    "2024-01-01 00:00:02,3,2,01, 1,b",
    "2024-01-01 00:00:03,4,,,1,10",
    "bad,,0,1,0,9,extra",
    "2024-01-01 00:00:05,6,1,0,0,,extra",
    "2024-01-01 00:00:06,7,1,1,1,",
    "",
    "a,b,c",
    "2024-01-01 00:00:07,8,1,true,1 ,a,,,",
]


def test_flag_counts_golden(spark):
    got = sorted(tuple(r) for r in flags.flag_counts(log_table(spark, FLAG_LINES)).collect())
    assert got == [
        ("", 1, 0, 0),
        ("10", 0, 0, 1),
        ("9", 0, 1, 0),
        ("a", 3, 1, 1),
        ("b", 0, 0, 0),
        ("key", 0, 0, 0),
    ]


def test_field_count_drops_trailing_empty_fields(spark):
    parsed = events.parse_event_log(log_table(spark, FLAG_LINES), required_fields=1).orderBy("offset").collect()
    by_ts = {r.ts: r for r in parsed}
    assert "2024-01-01 00:00:06" not in [r.ts for r in events.parse_event_log(log_table(spark, FLAG_LINES)).collect()]
    assert by_ts["a"].id == "b" and by_ts["a"].flag1 == "c" and by_ts["a"].click is None
    assert by_ts["2024-01-01 00:00:01"].group_key == "a"


def test_quarantine_reasons(spark):
    lines = [
        "2024-01-01 00:00:00,1,1,1,0,a",
        "bad,1,1,1,0,a",
        "2024-02-30 00:00:00,1,1,1,0,a",
        "2024-01-01 00:00:00,1.5,1,1,0,a",
        "2024-01-01 00:00:00,007,1,1",
        "bad,x,1,0,0,a",
        "",
    ]
    got = sorted((r.offset, r.reason) for r in events.quarantine_lines(log_table(spark, lines)).collect())
    offs = [0]
    for v in lines[:-1]:
        offs.append(offs[-1] + len(v) + 1)
    assert got == sorted([(offs[1], "bad_time"), (offs[2], "bad_time"), (offs[3], "bad_id"),
                          (offs[4], "short"), (offs[6], "short")])


def test_event_times_are_calendar_checked_and_zone_free(spark):
    lines = [
        "2026-3-5 7:01:02,1,1,1,0,a",
        "2026-03-05 07:01:02.999,2,1,1,0,a",
        "2024-02-29 23:59:59,3,1,1,0,a",
        "2023-02-29 00:00:00,4,1,1,0,a",
        "2026-03-05 24:00:00,5,1,1,0,a",
        "2026-03-05 23:59:60,6,1,1,0,a",
        " 2026-03-05 07:01:02,7,1,1,0,a",
        "2026/03/05 07:01:02,8,1,1,0,a",
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.id: r.epoch_s for r in events.typed_clicks(log_table(spark, lines)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"1": 1772694062, "2": 1772694062, "3": 1709251199}


def test_integer_ids_order_and_canonical_text(spark):
    ids = ["7", "007", "+7", "-0", "0", "-12", "-13", "10", "9", "1000000000000000000000000000000000000001",
           "999999999999999999999999999999999999999", "-1000000000000000000000000000000000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = df.select("id", canonical_integer(F.col("id")).alias("c")).orderBy(integer_order_key(F.col("id"))).collect()
    order = [r.c for r in rows]
    want = sorted(set(int(i) for i in ids))
    assert [int(c) for c in dict.fromkeys(order)] == want
    canon = {r.id: r.c for r in rows}
    assert canon["007"] == "7" and canon["+7"] == "7" and canon["-0"] == "0"


def test_tokens_split_on_five_separators_only(spark):
    lines = spark.createDataFrame(
        [("f", 0, "the cat  The\tcat."), ("f", 18, ""), ("f", 19, "  the\fcat \r"), ("f", 31, "a\u000bb c d　e")],
        "path string, offset bigint, value string",
    )
    got = sorted(tuple(r) for r in words.word_count(lines).collect())
    assert got == sorted([("The", 1), ("a\u000bb", 1), ("cat", 2), ("cat.", 1), ("c d　e", 1), ("the", 2)])
    toks = words.tokenize(lines).where("offset = 0").orderBy("pos").collect()
    assert [t.word for t in toks] == ["the", "cat", "The", "cat."] and [t.pos for t in toks] == [0, 1, 2, 3]


def test_empty_inputs_give_no_rows(spark):
    empty = log_table(spark, []).limit(0)
    assert flags.flag_counts(empty).count() == 0
    assert words.word_count(empty).count() == 0
    totals = words.corpus_totals(empty).collect()
    assert [tuple(r) for r in totals] == [(0, 0, 0, 0, 0, 0)]

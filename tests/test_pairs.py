"""Close pairs: golden case, brute-force equality on random inputs, salting, and plan shape."""

import random
from collections import Counter

import pytest

from clicktally.operators import events, pairs
from clicktally.plans.jobs import close_pairs_feed
from tests.conftest import log_table

PAIR_LINES = [
    "2024-01-01 00:00:00,10,1,1,0,a",
    "2024-01-01 00:00:01,9,1,1,0,a",
    "2024-01-01 00:00:02,11,1,1,0,a",
    "2024-01-01 00:00:01,12,1,0,0,a",
    "2024-01-01 00:00:01,,1,1,0,a",
    "2024-01-01 00:10:00,20,1,1,0,a",
    "2024-01-01 00:10:00,20,1,1,0,a",
    "2024-01-01 00:10:00,21,1,1",
    "2024-01-01 00:20:00.900,30,1,1,0,a",
    "2024-01-01 00:20:02.100,31,1,1,0,a",
    "2024-01-01 00:30:00,007,1,1,0,a",
    "2024-01-01 00:30:00,7,1,1,0,a",
    "2024-01-01 23:59:59,-12,1,1,0,a",
    "2024-01-02 00:00:00,-13,1,1,0,a",
    "2024-01-03 00:00:00.500,1000000000000000000000000000000000000001,1,1,0,a",
    "2024-01-03 00:00:01,1000000000000000000000000000000000000002,1,1,0,a",
]

ONE_WAY = [
    ("2024-01-01 00:00:01", "9", "10"),
    ("2024-01-01 00:00:01", "9", "11"),
    ("2024-01-01 00:10:00", "20", "21"),
    ("2024-01-01 00:10:00", "20", "21"),
    ("2024-01-02 00:00:00", "-13", "-12"),
    ("2024-01-03 00:00:00.500", "1000000000000000000000000000000000000001", "1000000000000000000000000000000000000002"),
]
DIRECTED_EXTRA = [
    ("2024-01-01 00:00:00", "10", "9"),
    ("2024-01-01 00:00:02", "11", "9"),
    ("2024-01-01 00:10:00", "21", "20"),
    ("2024-01-01 00:10:00", "21", "20"),
    ("2024-01-01 00:30:00", "007", "7"),
    ("2024-01-01 00:30:00", "7", "007"),
    ("2024-01-01 23:59:59", "-12", "-13"),
    ("2024-01-03 00:00:01", "1000000000000000000000000000000000000002", "1000000000000000000000000000000000000001"),
]


@pytest.mark.parametrize("hot", [None, 1])
def test_pairs_golden(spark, hot):
    lines = log_table(spark, PAIR_LINES)
    one = pairs.close_pairs(events.join_clicks(lines, True), 2, hot_bucket_rows=hot)
    both = pairs.close_pairs_directed(events.join_clicks(lines, False), 2, hot_bucket_rows=hot)
    assert sorted(tuple(r) for r in one.collect()) == sorted(ONE_WAY)
    assert sorted(tuple(r) for r in both.collect()) == sorted(ONE_WAY + DIRECTED_EXTRA)


def _brute(rows, w):
    one, both = [], []
    for ts_a, id_a, s_a in rows:
        for ts_b, id_b, s_b in rows:
            if abs(s_a - s_b) < w:
                if int(id_a) < int(id_b):
                    one.append((ts_a, id_a, id_b))
            if abs(s_a - s_b) < w and id_a != id_b:
                both.append((ts_a, id_a, id_b))
    return sorted(one), sorted(both)


@pytest.mark.parametrize("w,hot", [(1, None), (2, None), (2, 3), (7, 2)])
def test_pairs_match_brute_force(spark, w, hot):
    rng = random.Random(w * 31 + (hot or 0))
    lines, rows = [], []
    for i in range(160):
        s = rng.randrange(0, 40)
        ident = rng.choice(["1", "2", "3", "-4", "05", "5", "12", "700", "-0", "0"])
        ts = f"2024-01-01 00:00:{s:02d}"
        lines.append(f"{ts},{ident},1,1,0,k")
        rows.append((ts, ident, s))
        if rng.random() < 0.1:
            lines.append(f"{ts},{ident},1,1,0,k")
            rows.append((ts, ident, s))
    df = log_table(spark, lines)
    want_one, want_both = _brute(rows, w)
    one = pairs.close_pairs(events.join_clicks(df, True), w, hot_bucket_rows=hot)
    both = pairs.close_pairs_directed(events.join_clicks(df, False), w, hot_bucket_rows=hot)
    assert sorted(tuple(r) for r in one.collect()) == want_one
    assert sorted(tuple(r) for r in both.collect()) == want_both
    total = pairs.close_pair_total(events.join_clicks(df, False), w).first()
    assert (total.n_pairs, total.n_directed) == (len(want_one), len(want_both))
    per_id = {r.id: r.n_pairs for r in pairs.close_pair_counts_per_id(events.join_clicks(df, False), w).collect()}
    want_per_id = {}
    for _, a, _b in want_both:
        want_per_id[a] = want_per_id.get(a, 0) + 1
    assert per_id == want_per_id
    started = Counter(s_a for _, id_a, s_a in rows for _, id_b, s_b in rows if abs(s_a - s_b) < w and int(id_a) < int(id_b))
    per_second = pairs.pairs_per_second(events.join_clicks(df, True), w)
    assert {r.epoch_s % 60: r.n_pairs for r in per_second.collect()} == started


def test_seconds_with_very_many_ids_are_counted_without_pairs(spark):
    n = 40_000
    burst = spark.range(n).selectExpr("0L as epoch_s", "cast(id as string) as id_value")
    assert [tuple(r) for r in pairs.pairs_per_second(burst).collect()] == [(0, n * (n - 1) // 2)]


def test_feed_pairs_quarantine_bad_clicks(spark, workdir):
    values = ["2024-01-01 00:00:00,1,1,1,0,k", "2024-01-01 00:00:01,2,1,1,0,k", "2024-02-30 00:00:00,3,1,1,0,k", "2024-01-01 00:00:01,x,1,1,0,k"]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    found = close_pairs_feed(records, f"{workdir}/quarantine").collect()
    assert [(r.id_a, r.id_b) for r in found] == [("1", "2")]
    bad = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert {(r.path, r.offset, r.reason) for r in bad} == {("0", 2, "bad_time"), ("0", 3, "bad_id")}


def test_band_join_plan_is_an_equi_join(spark):
    df = log_table(spark, PAIR_LINES)
    for broadcast in ("-1", "10485760"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        plan = pairs.close_pairs(events.join_clicks(df, True))._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")


def test_bad_width_is_rejected(spark):
    with pytest.raises(ValueError):
        pairs.close_pairs(events.join_clicks(log_table(spark, PAIR_LINES), True), 0)

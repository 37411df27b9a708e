"""Conversions, sessions and reports on small logs that are made up for the test."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from clicktally.operators import flags, journeys, words
from tests.conftest import log_table

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def made_up_log(seed, n=1500, days=6):
    """``(second, id, clicked, converted, key)`` with a busy id, ties, repeats and long silences."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        who = rng.choice(["1", "1", "1", "007", "7", "é", "x y"])
        at = rng.choice([rng.randrange(days * 86400), rng.randrange(days) * 86400 + rng.choice([0, 1, 86398, 86399]), 1800 * rng.randrange(9)])
        rows.append((at, who, rng.random() < 0.3, rng.random() < 0.4, rng.choice(["b", "a", "Z", "é", "10", "9"])))
    return rows + rows[:30]


def as_lines(rows):
    when = lambda s: (START + timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    return [f"{when(s)},{i},0,{int(c)},{int(v)},{k}" for s, i, c, v, k in rows]


def seconds(t):
    return None if t is None else int((t.replace(tzinfo=timezone.utc) - START).total_seconds())


@pytest.mark.parametrize("seed", [1, 2])
def test_every_conversion_goes_to_the_latest_click(spark, seed):
    rows = made_up_log(seed)
    want = []
    for s, i, c, v, k in rows:
        if v:
            before = [(-t, key) for t, who, clicked, _, key in rows if clicked and who == i and t <= s]
            ago, key = (-s, k) if c else min(before, default=(None, None))
            want.append((i, s, None if ago is None else -ago, key))
    found = journeys.conversion_attribution(log_table(spark, as_lines(rows)).repartition(4)).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.id, seconds(r.converted_at), seconds(r.clicked_at), r.click_key) for r in found), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("gap", [0, 1800, 100_000])
def test_sessions_end_after_more_than_the_gap(spark, gap):
    rows = made_up_log(gap)
    by_id, want = defaultdict(list), []
    for r in rows:
        by_id[r[1]].append(r)
    for who, mine in by_id.items():
        session = []
        for r in [*sorted(mine), None]:
            if session and (r is None or r[0] - session[-1][0] > gap):
                want.append((who, session[0][0], session[-1][0], len(session), 0, sum(x[2] for x in session), sum(x[3] for x in session)))
                session = []
            session.append(r)
    found = journeys.activity_sessions(log_table(spark, as_lines(rows)).repartition(4), gap).collect()
    assert sorted((r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in found) == sorted(want)


def test_nothing_comes_of_lines_that_do_not_count(spark):
    lines = log_table(spark, ["", "bad,1,1,1,1,k", "2026-03-01 00:00:00,,1,1,1,k", "2026-03-01 00:00:00,1,1,1"])
    assert journeys.conversion_attribution(lines).count() == 0
    assert journeys.activity_sessions(lines).count() == 0
    assert [r.n_rows for r in flags.flag_count_subtotals(lines).collect()] == [1] * 8
    assert flags.flag_count_subtotals(lines.limit(2)).count() == 0
    with pytest.raises(ValueError):
        journeys.activity_sessions(lines, -1)


def test_collocations_need_lift_above_one(spark):
    lines = log_table(spark, ["a a a"] * 5 + ["new york"] * 5 + ["", "lonely"])
    found = {(r.word_a, r.word_b): (r.n, r.lift) for r in words.word_collocations(lines).collect()}
    assert found == {("a", "a"): (10, 1.5), ("new", "york"): (5, 3.0)}
    only = log_table(spark, ["x y"] * 9)
    assert words.word_collocations(only).count() == 0


def test_sessions_need_one_sort_per_pass_and_no_hash_table(spark, capsys):
    journeys.activity_sessions(log_table(spark, ["2026-03-01 00:00:00,1,1,1,1,k"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Sort ") == plan.count("- Exchange ") == 2 and "Aggregate" not in plan

"""Sessions of a made-up feed that arrives in files, with a stop, redelivered and late records."""

import datetime as dt
import random

import duckdb
import pandas as pd

from clicktally.plans.compare import diff
from clicktally.streaming import feed, sessions


def made_up_feed():
    rng, start, rows = random.Random(2), dt.datetime(2026, 3, 2), []
    for p in range(3):
        times = sorted(rng.choice([rng.randrange(5 * 86400), 1800 * rng.randrange(240)]) for _ in range(400))
        for o, s in enumerate(times):
            at = start + dt.timedelta(seconds=s - rng.choice([0, 0, 0, 60, 1800, 21599, 21601, 90_000, -40_000]))
            value = f"{at:%Y-%m-%d %H:%M:%S},{rng.choice(['1', '1', '1', '007', 'é', ''])},1,{o % 2},{o % 3},cmp-1"
            rows.append((p, o, start + dt.timedelta(seconds=s), None, rng.choice([value] * 9 + ["short,line", "bad" + value])))
    rows += rows[::7]
    return sorted(rows, key=lambda r: (r[2], r[0]))


def test_spans_of_many_ids_are_joined_at_once():
    spans = pd.DataFrame(
        [("b", 500, 500), ("a", 0, 900), ("a", 10, 20), ("b", 0, 0), ("a", 1000, 1000), ("b", 100, 100), ("c", 1000, 1000)],
        columns=["id", "start_s", "end_s"],
    ).assign(**dict.fromkeys(sessions.COUNTS, 1))
    found = sessions.join_spans(spans, 100)[["id", "start_s", "end_s", "n_rows"]]
    assert [*found.itertuples(index=False, name=None)] == [("a", 0, 1000, 3), ("b", 0, 100, 2), ("b", 500, 500, 1), ("c", 1000, 1000, 1)]

"""Estimates from sketches against exact numbers; the logs are made up for the test."""

import datetime as dt
import random

from clicktally.operators import gaps
from tests.conftest import log_table
from tests.test_journeys import START, as_lines


def test_gap_quantiles_of_any_range_of_days(spark, workdir):
    rng = random.Random(8)
    rows = [(int(rng.triangular(0, 5 * 86400, 80_000)), "7", rng.random() < 0.9, False, rng.choice(["hot", "hot", "hot", "Z", "é"])) for _ in range(30_000)]
    rows += [(5, "7", True, False, "once"), (100, "7", True, False, "far"), (4 * 86400 + 100, "", True, False, "far")]
    gaps.store_click_gaps(log_table(spark, [*as_lines(rows), "bad,7,0,1,0,hot"]).repartition(4), f"{workdir}/gaps")
    for first, last in ((0, 4), (1, 2), (4, 4)):
        day = lambda n: (START + dt.timedelta(days=n)).date()
        exact = {}
        for key in {r[4] for r in rows}:
            times = sorted(r[0] for r in rows if r[4] == key and r[2])
            found = sorted(b - a for a, b in zip(times, times[1:]) if first <= b // 86400 <= last)
            if found:
                exact[key] = found
        got = {r.group_key: r for r in gaps.click_gap_quantiles(spark, f"{workdir}/gaps", day(first), day(last)).collect()}
        assert got.keys() == exact.keys() and ("far" in got) == (last == 4)
        for key, values in exact.items():
            assert got[key].n_gaps == len(values)
            for name, q in gaps.QUANTILES.items():
                value = got[key][name]
                assert sum(v < value for v in values) <= (q + 0.02) * len(values)
                assert sum(v <= value for v in values) >= (q - 0.02) * len(values)

"""Bot scoring: gap features by hand, and no influence of held-out labels on the scores."""

import math

from clicktally.operators import model
from tests.conftest import log_table


def at(second, ident, click=1):
    return f"2024-01-01 {second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d},{ident},1,{click},0,k"


def test_gap_features(spark):
    lines = [at(0, "1"), at(0, "01", 0), at(30, "1"), at(1000, "+1"), at(5, "2"), at(5, "3", 0), "no time,1,1,1,0,k", at(5, "x")]
    found = {r.id: (r.log_gap, r.short_gaps) for r in model.behaviour_features(log_table(spark, lines)).collect()}
    assert set(found) == {"1", "2"}
    assert math.isclose(found["1"][0], math.log1p(30)) and math.isclose(found["1"][1], 2 / 3)
    assert found["2"] == (math.log1p(model.NO_GAP_S), 0.0)


def test_scores_do_not_depend_on_held_out_labels(spark):
    # Made-up ids: those below 20 come back every few seconds, the others every hour.
    lines = [at(i * (4 if ident < 20 else 3600) + ident, ident) for ident in range(40) for i in range(6)]
    log = log_table(spark, lines)

    def scores(odd_verdict):
        rows = [(i, str(i), "2024-01-02", ("bot" if i < 20 else "human") if i % 2 == 0 else odd_verdict) for i in range(40)]
        reviews = spark.createDataFrame(rows, "review_id long, user_id string, reviewed_at string, verdict string")
        return {r.id: r.score for r in model.bot_scores(log, reviews).collect()}

    first = scores("bot")
    assert first == scores("human")
    assert min(first[str(i)] for i in range(20)) > max(first[str(i)] for i in range(20, 40))

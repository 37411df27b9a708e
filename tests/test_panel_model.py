import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from clicktally.operators import panel_model
from clicktally.operators.model import review_labels
from clicktally.plans import queries
from clicktally.sources.tables import read_table
from tests.conftest import log_table

CUT = datetime(2026, 7, 1, tzinfo=timezone.utc)


def test_scores_hold_on_accounts_reviewed_later(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = {r.id: r.score for r in queries.bot_model_rollout(spark, folder, CUT).collect()}
    reviews = read_table(spark, folder, "panel_reviews")
    early = {r.user_id.strip() for r in reviews.where(F.col("reviewed_at") < F.lit(CUT)).collect()}
    later = [(scores[r.id], r.label) for r in review_labels(reviews).collect() if r.id in scores and r.id not in early]
    bots, humans = ([s for s, label in later if label == kind] for kind in (1, 0))
    assert len(bots) >= 20 and len(humans) >= 20
    assert sum((b > h) + (b == h) / 2 for b in bots for h in humans) / (len(bots) * len(humans)) >= 0.85
    assert sum((s - label) ** 2 for s, label in later) / len(later) <= 0.15
    assert all(0 <= s <= 1 for s in scores.values())


def test_features_of_odd_accounts(spark):
    # Made-up lines: a timer, two ids of one integer, an account without a valid time, and no account.
    lines = [f"2026-03-01 0{h}:00:00,5,1,1,0,k" for h in range(8)] + [
        "2026-03-01 00:00:00,007,1,1,0,k", "2026-03-02 00:00:00,7,1,0,0,k", "bad,8,1,1,0,k", "2026-03-01 00:00:00,guest,1,1,0,k", "short,9"]
    found = {r.id: r for r in panel_model.timing_features(log_table(spark, lines)).collect()}
    assert found.keys() == {"5", "7", "8"}
    assert found["5"].same_gap == 1 and found["5"].crowded == 1 / 8
    assert (found["7"].crowded, found["7"].click_share) == (1, 0.5)
    assert (found["8"].crowded, found["8"].same_gap) == (0, 0)

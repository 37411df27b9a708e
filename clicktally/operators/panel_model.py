"""A stored model that scores how likely an account is automated, by when it is active.

Two habits give automation away: clicks within a second of other accounts, as rings make them, and the
same pause again and again, as a timer makes it. A few more features describe the usual pace. None
depends on an account's id, on texts, or on the length of the log.
"""

from __future__ import annotations

from datetime import datetime
from math import log1p

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.ids import canonical_integer
from clicktally.functions.logline import flag_is_set
from clicktally.operators.flags import full_rows
from clicktally.operators.model import review_labels

FEATURES = ["crowded", "same_gap", "short_gaps", "log_gap", "click_share"]
SHORT_GAP_S = 60
NO_GAP_S = 30 * 86_400


def timing_features(lines: DataFrame) -> DataFrame:
    """One row per canonical integer id of a full line, with :data:`FEATURES`.

    Rows are counted per id and second first. Ids without a valid time have the features of one lone row.
    """
    rows = with_epoch_seconds(full_rows(lines)).withColumn("account", canonical_integer(F.col("id"))).where("account IS NOT NULL")
    seconds = rows.groupBy("account", "epoch_s").agg(F.count_if(flag_is_set(F.col("click"))).alias("clicks"), F.count(F.lit(1)).alias("n"))

    clicked = seconds.where("clicks > 0 AND epoch_s IS NOT NULL").select("account", "epoch_s")
    near = clicked.select("account", F.explode(F.array(*[F.col("epoch_s") + d for d in (-1, 0, 1)])).alias("epoch_s")).distinct()
    busy = near.groupBy("epoch_s").agg(F.count(F.lit(1)).alias("accounts"))
    crowded = clicked.join(busy, "epoch_s").groupBy("account").agg(F.avg((F.col("accounts") > 1).cast("double")).alias("crowded"))

    gap = F.col("epoch_s") - F.lag("epoch_s").over(Window.partitionBy("account").orderBy("epoch_s"))
    gaps = clicked.select("account", gap.alias("gap")).where("gap IS NOT NULL")
    paces = gaps.groupBy("account", "gap").agg(F.count(F.lit(1)).alias("n")).groupBy("account").agg(
        (F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("same_gap"),
        (F.sum(F.when(F.col("gap") <= SHORT_GAP_S, F.col("n")).otherwise(0)) / F.sum("n")).alias("short_gaps"),
        F.log1p(F.expr("percentile(gap, 0.5, n)")).alias("log_gap"),
    )
    accounts = seconds.groupBy("account").agg((F.sum("clicks") / F.sum("n")).alias("click_share"))
    found = accounts.join(crowded, "account", "left").join(paces, "account", "left")
    lone = dict.fromkeys(FEATURES, 0.0) | {"log_gap": log1p(NO_GAP_S)}
    return found.fillna(lone).select(F.col("account").alias("id"), *FEATURES)


def train(lines: DataFrame, reviews: DataFrame, before: datetime) -> PipelineModel:
    """Fit a model on the accounts' verdicts in reviews made before a time; later reviews are not looked at."""
    labels = review_labels(reviews.where(F.col("reviewed_at") < F.lit(before)))
    known = timing_features(lines).join(labels, "id").select(*FEATURES, "label")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=4, minInstancesPerNode=4, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def score(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """``id, score``: the probability that each account of ``lines`` is automated."""
    scored = model.transform(timing_features(lines))
    return scored.select("id", vector_to_array("probability")[1].cast("double").alias("score"))

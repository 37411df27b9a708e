"""Scoring how likely a clicking user id is automated, learned from manual reviews.

**Labels.** Each reviewed id (trimmed, canonical integer) takes the verdict of its latest review
(ties to the larger review id), lower-cased: ``bot`` is 1, ``human`` is 0, anything else is no
label. Only ids whose integer value is *even* are used for training; odd ids are held out so the
score can be checked on ids the model never saw.

**Features** come only from the times between an id's consecutive log rows, never from the id's
text or value: their median, and the share of gaps of up to a minute.

The model is a strongly regularised logistic regression. Features and penalty were chosen by
cross-validation on even ids, where volume, rates, bursts and co-clicks added nothing to the two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.eventtime import with_epoch_seconds
from clicktally.functions.ids import canonical_integer, is_integer_text
from clicktally.functions.logline import flag_is_set, with_fields

FEATURES = ["log_gap", "short_gaps"]
SHORT_GAP_S = 60
# The gap of an id that is seen in one second only.
NO_GAP_S = 30 * 86_400


def review_labels(reviews: DataFrame) -> DataFrame:
    """``(id, label)`` from the latest review of each id; undecided verdicts give no row."""
    r = reviews.withColumn("id", canonical_integer(F.trim(F.col("user_id")))).where(F.col("id").isNotNull())
    latest = r.withColumn(
        "_n", F.row_number().over(Window.partitionBy("id").orderBy(F.col("reviewed_at").desc(), F.col("review_id").desc()))
    ).where(F.col("_n") == 1)
    verdict = F.lower(F.col("verdict"))
    return latest.select(
        "id", F.when(verdict == "bot", 1.0).when(verdict == "human", 0.0).alias("label")
    ).where(F.col("label").isNotNull())


def is_even_id(id_col) -> F.Column:
    return F.substring(id_col, -1, 1).isin("0", "2", "4", "6", "8")


def behaviour_features(lines: DataFrame) -> DataFrame:
    """One row per canonical integer id that clicks, with the columns in :data:`FEATURES`.

    Rows are first counted per id and second, so a busy id has at most one row for each second of
    the log. Rows without a valid time have no gap.
    """
    rows = with_epoch_seconds(with_fields(lines.select("value"))).where(F.col("n_fields") >= 4)
    rows = rows.where(is_integer_text(F.col("id"))).withColumn("cid", canonical_integer(F.col("id")))
    seconds = rows.groupBy("cid", "epoch_s").agg(
        F.count("epoch_s").alias("c"), F.count_if(flag_is_set(F.col("click"))).alias("n_clicks")
    )
    before = F.lag("epoch_s").over(Window.partitionBy("cid").orderBy("epoch_s"))
    repeated = F.sum(F.greatest(F.col("c") - 1, F.lit(0)))
    found = seconds.withColumn("gap", F.col("epoch_s") - before).groupBy("cid").agg(
        F.sum("n_clicks").alias("n_clicks"),
        F.percentile_approx("gap", 0.5).alias("gap"),
        ((repeated + F.count_if(F.col("gap") <= SHORT_GAP_S)) / F.nullif(repeated + F.count("gap"), F.lit(0))).alias("short_gaps"),
    )
    return found.where(F.col("n_clicks") > 0).select(
        F.col("cid").alias("id"),
        F.log1p(F.coalesce("gap", F.lit(NO_GAP_S))).alias("log_gap"),
        F.coalesce("short_gaps", F.lit(0.0)).alias("short_gaps"),
    )


def bot_scores(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(id, score)`` for every clicking canonical integer id; trained on even labelled ids only."""
    feats = behaviour_features(lines).checkpoint(eager=True)
    labels = review_labels(reviews)
    train = feats.join(labels, "id").where(is_even_id(F.col("id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select("id", vector_to_array("probability")[1].cast("double").alias("score"))

"""Chance that a like is returned within its lifetime: features, training, scoring.

Features describe both members by a span of swipes that ends before the likes
they are used for, so no like is explained by its own return.  The model learns
from the likes of a second span, whose lifetimes are over, and scores the likes
that are still waiting; both use features from a span of the same length.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.time import DAY_MS, FIFTEEN_DAYS_MS
from likewise.operators.matching import MATCHED, STORED, other_member, pending_from_walk

FEATURES = ["liker_likes", "target_admirers", "target_likes_given", "liker_admirers",
            "same_region", "liker_paid", "target_paid", "self_like"]
SPAN_MS = 13 * DAY_MS


def member_features(swipes: DataFrame, users: DataFrame, until_ms: int, span_ms: int = SPAN_MS) -> DataFrame:
    """Per member: likes given and distinct admirers in the span before ``until_ms``, region and paid tier flag."""
    received = F.unix_millis("received_at")
    likes = (swipes.where(F.col("is_like") & (received >= until_ms - span_ms) & (received < until_ms))
             .dropDuplicates(["request_id"]))
    given = likes.groupBy(F.col("user_id").alias("member")).agg(F.count("*").alias("likes_given"))
    admired = likes.groupBy(F.col("target_id").alias("member")).agg(
        F.count_distinct("user_id").alias("admirers"))
    dim = users.select(F.col("user_id").alias("member"), "region",
                       F.lower(F.trim("subscription_tier")).isin("premium", "plus")
                       .cast("double").alias("paid"))
    return (given.join(admired, "member", "full").join(dim, "member", "left")
            .fillna(0, ["likes_given", "admirers"]).fillna(0.0, ["paid"]))


def _with_features(likes: DataFrame, members: DataFrame) -> DataFrame:
    liker = members.select(F.col("member").alias("user_id"),
                           F.col("likes_given").alias("liker_likes"),
                           F.col("admirers").alias("liker_admirers"),
                           F.col("region").alias("liker_region"),
                           F.col("paid").alias("liker_paid"))
    target = members.select(F.col("member").alias("target_id"),
                            F.col("admirers").alias("target_admirers"),
                            F.col("likes_given").alias("target_likes_given"),
                            F.col("region").alias("target_region"),
                            F.col("paid").alias("target_paid"))
    out = likes.join(liker, "user_id", "left").join(target, "target_id", "left")
    out = out.withColumn("same_region", (F.col("liker_region") == F.col("target_region"))
                         .cast("double")).withColumn(
        "self_like", (F.col("user_id") == F.col("target_id")).cast("double"))
    for c in ("liker_likes", "target_admirers", "target_likes_given", "liker_admirers"):
        out = out.withColumn(c, F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")))
    return out.fillna(0.0, FEATURES)


def training_rows(swipes: DataFrame, walk: DataFrame, users: DataFrame, end_ms: int,
                  span_ms: int = SPAN_MS) -> DataFrame:
    """Likes stored in the last span whose lifetime ended by ``end_ms``, labelled 1 if a match consumed them."""
    from_ms = end_ms - FIFTEEN_DAYS_MS - span_ms
    stored = (walk.where(F.col("outcome") == STORED)
              .where(F.col("t").between(from_ms, end_ms - FIFTEEN_DAYS_MS))
              .select("lo", "hi", F.col("u").alias("user_id"),
                      other_member(F.col("lo"), F.col("hi"), F.col("u")).alias("target_id"),
                      F.col("t").alias("since")))
    consumed = (walk.where(F.col("outcome") == MATCHED)
                .select("lo", "hi", "since", F.lit(1.0).alias("label")))
    labelled = (stored.join(consumed, ["lo", "hi", "since"], "left")
                .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    return _with_features(labelled, member_features(swipes, users, from_ms, span_ms))


def fit(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def held_out_auc(rows: DataFrame) -> float:
    """Area under the ROC curve on a fifth of the pairs, for a model fitted to the others."""
    unseen = F.pmod(F.xxhash64("lo", "hi"), F.lit(5)) == 0
    scored = fit(rows.where(~unseen)).transform(rows.where(unseen))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def probability_of_return(model: PipelineModel, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.withColumn("p_return", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def score_pending(swipes: DataFrame, walk: DataFrame, users: DataFrame, end_ms: int,
                  span_ms: int = SPAN_MS) -> DataFrame:
    """Pending likes at ``end_ms`` with ``p_return``, their learned chance of a return (null if nothing can be learned)."""
    columns = ["user_id", "target_id", "since", "expires_at"]
    train = training_rows(swipes, walk, users, end_ms, span_ms)
    pending = pending_from_walk(walk, end_ms)
    if train.isEmpty():
        return pending.select(*columns, F.lit(None).cast("double").alias("p_return"))
    # Waiting likes are all younger than the lifetime, so this span lies before them.
    rows = _with_features(pending, member_features(swipes, users, end_ms - FIFTEEN_DAYS_MS, span_ms))
    return probability_of_return(fit(train), rows).select(*columns, "p_return")

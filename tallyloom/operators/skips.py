"""Skip prediction for listens: features, training and scoring with Spark ML.

Features per listen: whether it was on radio or shared, the hour and weekday it happened,
and smoothed skip rates and popularity of its track and of its user, learnt from the
training listens only (target encoding by grouped aggregates joined back on the key,
leaving each training row's own label out).
The model is a logistic regression.  Listens are split into training and held-out sets
by a hash of their columns, so the split is the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shared_dir

FEATURES = ["radio_f", "shared_f", "hour_sin", "hour_cos", "weekend",
            "track_rate", "track_log_plays", "user_rate", "user_log_plays"]
PRIOR_WEIGHT = 20.0


def split_listens(listens: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Adds ``held_out``: a deterministic pseudo-random share of the listens."""
    bucket = F.pmod(F.xxhash64(*listens.columns), F.lit(1000))
    return listens.withColumn("held_out", bucket < int(held_out_share * 1000))


def _key_stats(train: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per key: training listens and skips."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_n"), F.sum("label").alias(f"{prefix}_skips"))


def _encode(key: str, prefix: str, prior: float) -> list:
    """Smoothed skip rate and log listens of a key, leaving a training row's own label out.

    Without leaving it out, a training row would see its own answer inside its key's
    rate, and the model would trust the rates more than they deserve on new listens.
    """
    counted = F.col("in_train") & F.col(key).isNotNull()
    own = F.when(counted, F.col("label")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col(f"{prefix}_n"), F.lit(0)) - counted.cast("long")
    skips = F.coalesce(F.col(f"{prefix}_skips"), F.lit(0.0)) - own
    return [((skips + F.lit(PRIOR_WEIGHT * prior)) / (n + F.lit(PRIOR_WEIGHT))).alias(f"{prefix}_rate"),
            F.log1p(n.cast("double")).alias(f"{prefix}_log_plays")]


def skip_features(listens: DataFrame, train: DataFrame, prior: float) -> DataFrame:
    """Feature columns for every listen, encoded with statistics of ``train``.

    ``listens`` must carry ``in_train`` (the row is one of the training rows) and ``label``.
    """
    at = F.coalesce("listened_at", "received_at")
    # Listens without a user have no match; a key from the rest of the row spreads them over the tasks.
    spread = F.when(F.col("user_id").isNull(), F.xxhash64("track_id", "received_at", "listened_at"))
    # The joins shuffle every listen, so they get the hour and the weekend as small values and training needs no times in them.
    base = listens.select("*", F.hour(at).alias("_hour"), F.dayofweek(at).isin(1, 7).alias("_weekend"), spread.alias("_spread"))
    # Checkpointed, so that adaptive execution can split the listens of a chart track in the join.
    shared_dir(listens.sparkSession)
    tracks = _key_stats(train, "track_id", "track").checkpoint()
    users = _key_stats(train.where(F.col("user_id").isNotNull()), "user_id", "user").checkpoint()
    joined = base.join(tracks, "track_id", "left").join(
        users.withColumn("_none", F.lit(None).cast("long")).withColumnRenamed("user_id", "_user"),
        (F.col("user_id") == F.col("_user")) & F.col("_spread").eqNullSafe(F.col("_none")), "left")
    angle = F.col("_hour").cast("double") * F.lit(2 * 3.141592653589793 / 24)
    featured = joined.select(
        "*",
        F.coalesce(F.col("radio"), F.lit(0)).cast("double").alias("radio_f"),
        F.coalesce(F.col("shared"), F.lit(0)).cast("double").alias("shared_f"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"), F.col("_weekend").cast("double").alias("weekend"),
        *_encode("track_id", "track", prior), *_encode("user_id", "user", prior))
    return featured.drop("_hour", "_weekend", "_spread", "_none", "_user")


def skip_prediction(listens: DataFrame, held_out_share: float = 0.2) -> DataFrame:
    """Train on the labelled training listens and score every listen.

    Returns ``(user_id, track_id, listened_at, received_at, skipped, held_out,
    skip_probability, predicted_skip)``.
    """
    split = (split_listens(listens, held_out_share).withColumn("label", F.col("skipped").cast("double"))
             .withColumn("in_train", ~F.col("held_out") & F.col("label").isNotNull()))
    train = split.where("in_train")
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    featured = skip_features(split, train, prior)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001),
    ]).fit(featured.where("in_train"))
    scored = model.transform(featured)
    return scored.select("user_id", "track_id", "listened_at", "received_at", "skipped", "held_out",
                         vector_to_array("probability")[1].alias("skip_probability"),
                         F.col("prediction").cast("int").alias("predicted_skip"))

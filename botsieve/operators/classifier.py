"""A learned bot score per address from its sliding-profile behaviour.

Features summarise an address's profiles (activity, click share, category
spread, how often the rules fire); a class-weighted logistic regression is trained on the
addresses with a reviewed label, holding out a fifth of them (chosen by a hash
of the address, so the split is stable) to measure accuracy.  Training and
scoring are Spark ML jobs: the feature table has one row per address.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import high_click_ratio, many_categories
from ..settings import RuleLimits

FEATURES = (
    "log_windows", "log_events", "log_max_events", "click_share", "max_categories",
    "mean_categories", "no_view_share", "ratio_flag_share", "category_flag_share", "mean_events",
)
HOLDOUT_BUCKETS = 5


def address_features(profiles: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """One row per address with the behaviour features of its profiles."""
    n_cat = F.size("category_ids")
    agg = profiles.groupBy("ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("events").alias("events"),
        F.max("events").alias("max_events"),
        F.sum("clicks").alias("clicks"),
        F.max(n_cat).alias("max_categories"),
        F.avg(n_cat).alias("mean_categories"),
        F.avg((F.col("views") == 0).cast("double")).alias("no_view_share"),
        F.avg(high_click_ratio(limits.ratio_limit).cast("double")).alias("ratio_flag_share"),
        F.avg(many_categories(limits.category_limit).cast("double")).alias("category_flag_share"),
        F.avg("events").alias("mean_events"),
    )
    return agg.select(
        "ip",
        F.log1p("windows").alias("log_windows"),
        F.log1p("events").alias("log_events"),
        F.log1p("max_events").alias("log_max_events"),
        (F.col("clicks") / F.col("events")).alias("click_share"),
        F.col("max_categories").cast("double"),
        "mean_categories", "no_view_share", "ratio_flag_share", "category_flag_share", "mean_events",
    )


def holdout_flag(ip: str = "ip"):
    """True for the fifth of addresses held out from training."""
    return F.pmod(F.xxhash64(F.col(ip)), F.lit(HOLDOUT_BUCKETS)) == 0


def train(features: DataFrame, labels: DataFrame):
    """Fit the scaler and logistic regression on labelled, non-held-out addresses."""
    labelled = features.join(labels, "ip").where(~holdout_flag()).withColumn(
        "label", F.col("is_bot").cast("double"))
    # Bots are rare among reviewed addresses: weigh each class to the same total.
    share = labelled.agg(F.avg("label").alias("p")).first().p or 0.5
    share = min(max(share, 0.01), 0.99)
    labelled = labelled.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=200, regParam=0.05, elasticNetParam=0.0),
    ])
    return pipeline.fit(labelled)


def score_addresses(profiles: DataFrame, labels: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """``ip, bot_probability, is_bot_predicted`` for every address with events."""
    features = address_features(profiles, limits).persist()
    model = train(features, labels)
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select("ip", p.alias("bot_probability"), (p >= 0.5).alias("is_bot_predicted"))

"""Models learned from the usage table with Spark MLlib.

* ``query_failure_model``: logistic regression predicting whether a cohort count fails
  from its definition's shape, its user and when it ran, evaluated on held-out requests.
* ``user_role_clustering``: k-means over each user's mix of activities.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import user_key
from usagelens.plans import views
from usagelens.plans.activity import ACTIVITY_TEMPLATES
from usagelens.plans.concepts import cohort_definition_shape

SHAPE_FEATURES = ("panels", "subpanels", "items", "excluded_panels")


def failure_training_set(log: DataFrame) -> DataFrame:
    """One row per finished cohort count request: shape, user, hour, weekday and ``failed``."""
    outcome = views.count_query(log).where(F.col("QueryEndTime").isNotNull()).groupBy("RequestId").agg(
        F.max((~F.col("Success")).cast("double")).alias("failed"),
        F.min("QueryStartTime").alias("_start"),
    )
    shape = cohort_definition_shape(log).where(F.col("RequestId").isNotNull()).groupBy("RequestId").agg(
        *[F.max(c).alias(c) for c in SHAPE_FEATURES], F.first(user_key("User")).alias("user")
    )
    rows = outcome.join(shape, "RequestId")
    # Missing parts of a definition count as empty; an unknown start time as hour 0, day 0.
    return rows.select(
        "RequestId",
        F.coalesce("user", F.lit("(none)")).alias("user"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SHAPE_FEATURES],
        F.coalesce(F.hour("_start").cast("double"), F.lit(0.0)).alias("hour"),
        F.coalesce(F.dayofweek("_start").cast("double"), F.lit(0.0)).alias("weekday"),
        "failed",
    )


def query_failure_model(log: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Held-out cohort count requests with their predicted failure probability.

    Requests are split by a hash of RequestId, so the split is stable across runs; the
    model is fit on the rest.  Columns: RequestId, failed (0/1), prediction, probability.
    """
    data = failure_training_set(log)
    bucket = (F.abs(F.xxhash64("RequestId", F.lit(seed))) % 1000) / 1000.0
    train = data.where(bucket >= test_fraction)
    test = data.where(bucket < test_fraction)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="user", outputCol="user_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["user_ix"], outputCols=["user_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*SHAPE_FEATURES, "hour", "weekday", "user_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "RequestId",
        F.col("failed").cast("int").alias("failed"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def activity_mix(log: DataFrame) -> DataFrame:
    """Per user key: rows of each activity and each activity's share of the user's rows."""
    t = F.col("MessageTemplate")
    rows = log.withColumn("user", user_key("User")).where(F.col("user").isNotNull())
    counts = rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(t == tpl, 1)).alias(name) for name, tpl in ACTIVITY_TEMPLATES.items()],
    )
    return counts.select(
        "user", "rows", *[(F.col(n) / F.col("rows")).alias(f"{n}_share") for n in ACTIVITY_TEMPLATES]
    )


def user_role_clustering(log: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Users grouped by their activity mix with k-means; ``role`` is the cluster number.

    Features are the shares of each activity, standardised.  Columns: user, role, rows and
    the share columns.
    """
    mix = activity_mix(log)
    shares = [f"{n}_share" for n in ACTIVITY_TEMPLATES]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=shares, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="role", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(mix)
    return model.transform(mix).select("user", F.col("role").cast("int"), "rows", *shares)

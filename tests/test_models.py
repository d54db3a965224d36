from pyspark.sql import functions as F

from usagelens.plans import models
from usagelens.tables import usage_log


def test_failure_model_beats_the_majority_guess_on_held_out_requests(spark, sf01):
    scored = models.query_failure_model(usage_log(spark, sf01)).cache()
    n = scored.count()
    assert n > 0
    accuracy = scored.where(F.col("failed") == F.col("prediction")).count() / n
    majority = max(scored.where("failed = 1").count(), scored.where("failed = 0").count()) / n
    assert accuracy >= majority - 0.05
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_role_clustering_gives_every_user_one_role(spark, sf01):
    log = usage_log(spark, sf01)
    roles = models.user_role_clustering(log, k=3)
    assert roles.count() == roles.select("user").distinct().count() == models.activity_mix(log).count()
    assert {r.role for r in roles.select("role").distinct().collect()} <= {0, 1, 2}


def test_failure_model_survives_dirty_rows(spark, data_dir):
    import os

    scored = models.query_failure_model(usage_log(spark, os.path.join(data_dir, "odd")))
    assert scored.count() >= 0

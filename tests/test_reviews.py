"""Concurrency, refinement, unusual access and the shareable copy, on rows made up for the tests."""

import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from usagelens.plans import views
from usagelens.plans.sharing import shareable_usage_log
from usagelens.streaming.jobs import stream_refused_login_alerts
from usagelens.tables import usage_log


def test_the_shareable_copy_hides_names_at_any_depth(spark, sf01):
    log = usage_log(spark, sf01)
    shared = shareable_usage_log(log, "made-up secret")
    for view in views.VIEWS.values():
        assert view(shared).count() == view(log).count()
    payload = '{"user":"Ann","a":[{"TOKEN":{"x":1},"n":1.50,"Error":null}],"b":"User"}'
    users = ["Ann ", "ann", "Bob", " ", None]
    rows = spark.createDataFrame([(u, payload if i else "{broken", None) for i, u in enumerate(users)], "User string, Properties string, Renderings string")
    found = shareable_usage_log(rows, "made-up secret").collect()
    assert found[0]["User"] == found[1]["User"] != found[2]["User"] and found[3]["User"] is found[4]["User"] is None
    assert found[0]["Properties"] is None
    assert found[1]["Properties"] == '{"user":"removed","a":[{"TOKEN":"removed","n":1.50,"Error":null}],"b":"User"}'
    assert json.loads(found[1]["Properties"])["b"] == "User"
    assert shareable_usage_log(rows, "another made-up secret").first()["User"] != found[0]["User"]


def test_each_alert_is_stored_once(spark, sf01, workdir):
    log = usage_log(spark, sf01)
    template = "User is not authorized to use Birch. Error:{Error}"
    row = {"Id": "x", "MessageTemplate": template, "Properties": '{"Error":"eve is not a Birch user."}', "Timestamp": datetime(2024, 1, 1)}
    refused = spark.createDataFrame([tuple(row.get(c) for c in log.columns)], log.schema.simpleString()[7:-1].replace(":", " "))
    for attempts, alerts in ((2, 0), (1, 1), (4, 1)):
        refused.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(attempts)))).drop("_n").coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema(refused.schema).parquet(f"{workdir}/in")
        totals = stream_refused_login_alerts(spark, stream, f"{workdir}/checkpoint", f"{workdir}/out").collect()
        assert len(totals) == alerts
        stored = spark.read.schema("user string, attempts bigint, batch_id int").parquet(f"{workdir}/out/alerts") if alerts else []
        assert not alerts or [r["user"] for r in stored.collect()] == ["eve"]
    assert totals[0]["attempts"] == 7

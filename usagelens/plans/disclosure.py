"""Released patient data: under which approval, and counts that single out a few patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import user_key
from usagelens.operators.asof import latest_before
from usagelens.plans import views


def disclosure_register(log: DataFrame) -> DataFrame:
    """Every release of patient data, with the approval attested at the session's latest login before it.

    ``approval`` is ``valid``, ``expired`` at the time of the release, ``undated``, or ``missing`` without
    such a login.  Several logins at the same instant count together.  Records loaded twice
    appear once.
    """
    datasets = views.dataset_query(log).withColumns({"kind": F.lit("dataset"), "dataset": F.col("UniversalId"), "patients": F.col("PatientCount")})
    people = views.demographics_query(log).withColumns(
        {"kind": F.lit("demographics"), "dataset": F.lit(None).cast("string"), "patients": F.col("ExportedCount")}
    )
    columns = ["kind", "Timestamp", user_key("User").alias("user"), "SessionId", "RequestId", "dataset", F.col("patients").cast("bigint")]
    released = F.col("Success") & (F.col("patients") > 0)
    releases = datasets.where(released).select(*columns).unionByName(people.where(released).select(*columns)).distinct()
    logins = views.login(log).groupBy("SessionId", "Timestamp").agg(
        F.struct(
            F.coalesce(F.max("IsIdentified"), F.lit(False)).alias("identified"),
            F.max("DocInstitution").alias("institution"),
            F.max("DocTitle").alias("title"),
            F.min("DocExpirationDate").alias("expires"),
        ).alias("_login")
    )
    found = latest_before(releases, logins, "SessionId", "Timestamp", "_login")
    expires = F.col("_login.expires")
    approval = (
        F.when(F.col("_login").isNull(), "missing")
        .when(expires.isNull(), "undated")
        .when(expires < F.col("Timestamp").cast("timestamp_ntz"), "expired")
        .otherwise("valid")
    )
    own = ("kind", "Timestamp", "user", "SessionId", "RequestId", "dataset", "patients")
    return found.select(*own, approval.alias("approval"), "_login.identified", "_login.institution", "_login.title", "_login.expires")


def differencing_risk_counts(log: DataFrame, limit: int = 10) -> DataFrame:
    """Cohort counts that differ by 1 to ``limit`` patients from an earlier one of the user with one concept more or less.

    The two results together tell something about those few patients.  ``difference`` is the
    smallest.  Neighbouring definitions are met by the concepts that they share: each count is
    listed under all its concepts, and under them without each one.  Of equal definitions with
    equal results only the earliest is kept to be met, so frequent repeats make no pairs.
    """
    who = user_key("User")
    counts = views.count_query(log).where(F.col("Success") & who.isNotNull() & F.col("Timestamp").isNotNull())
    patients = F.when(F.col("PatientCount").rlike(r"^-?\d+$"), F.col("PatientCount").try_cast("bigint"))
    counts = counts.select(who.alias("user"), "RequestId", "Timestamp", patients.alias("patients")).where("patients IS NOT NULL")
    counts = counts.groupBy("user", "RequestId").agg(F.min("Timestamp").alias("Timestamp"), F.max("patients").alias("patients"))
    concepts = views.count_query_detail(log).where(F.col("ConceptId").isNotNull() & F.col("RequestId").isNotNull())
    concepts = concepts.groupBy("RequestId").agg(F.array_sort(F.collect_set("ConceptId")).alias("_own"))
    counts = counts.join(concepts, "RequestId", "left").withColumn("_own", F.coalesce("_own", F.array().cast("array<string>")))

    name = lambda chosen: F.sha2(F.array_join(chosen, ","), 256)
    entry = lambda chosen, whole: F.struct(name(chosen).alias("_concepts"), F.lit(whole).alias("_whole"))
    without_one = F.transform("_own", lambda c: entry(F.array_remove("_own", c), False))
    listed = counts.select("user", "RequestId", "Timestamp", "patients", F.inline(F.concat(F.array(entry(F.col("_own"), True)), without_one)))
    # Results at most ``limit`` apart are in the same or in neighbouring bands.
    band = F.floor(F.col("patients") / limit)
    met = listed.groupBy("user", "_concepts", (~F.col("_whole")).alias("_whole"), F.col("patients").alias("_other"))
    met = met.agg(F.min("Timestamp").alias("_first")).withColumn("_band", F.floor(F.col("_other") / limit))
    seeking = listed.withColumn("_band", F.explode(F.array(band - 1, band, band + 1)))
    pairs = seeking.join(met, ["user", "_concepts", "_whole", "_band"]).withColumn("difference", F.abs(F.col("patients") - F.col("_other")))
    pairs = pairs.where((F.col("_first") < F.col("Timestamp")) & F.col("difference").between(1, limit))
    return pairs.groupBy("user", "RequestId", "Timestamp", "patients").agg(F.min("difference").alias("difference"))

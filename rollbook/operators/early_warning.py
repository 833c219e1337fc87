"""Early warning: predict which enrolments will end ineligible.

Features come from the first weeks of term only (sessions held before a
cutoff a fixed number of days after the first session), labels from the
final eligibility report at the default threshold.  Enrolments with no
session at all (N/A) are left out.  The model is MLlib's logistic
regression, trained with distributed tree aggregation; the cutoff date is
computed on the cluster as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.lineage import materialize
from rollbook.operators.report import classify, present_counts, session_totals
from rollbook.schema import DEFAULT_THRESHOLD
from rollbook.sources.tables import Tables

FEATURES = ["early_sessions", "early_present", "early_absent", "early_rate", "total_sessions", "level", "late_registration"]


def enrolment_features(t: Tables, early_days: int = 14, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per (student, course) enrolment with early features and the final label."""
    sessions = t.attendance_session
    cutoff = sessions.agg(F.date_add(F.min("session_date"), early_days)).scalar()
    early = sessions.where(F.col("session_date") < cutoff).select("session_id", "course_id")
    early_total = early.groupBy("course_id").agg(F.count(F.lit(1)).alias("early_sessions"))
    marks = t.attendance_record.select("session_id", "student_id", "status")
    # What was entered later was not known then.
    known = t.attendance_record.where(F.col("recorded_at") < cutoff).select("session_id", "student_id", "status")
    early_present = present_counts(known, early).withColumnRenamed("sessions_present", "early_present")
    early_absent = (
        known.where(F.col("status") == "Absent")
        .select("session_id", "student_id")
        .distinct()
        .join(early, "session_id")
        .groupBy("student_id", "course_id")
        .agg(F.count(F.lit(1)).alias("early_absent"))
    )
    enrol = (
        t.student_course.groupBy("student_id", "course_id")
        .agg(F.min("registered_at").alias("registered_at"))
        .join(t.student.select("student_id", "level"), "student_id")
        .withColumn("late_registration", (F.to_date("registered_at") >= cutoff).cast("double"))
    )
    final = classify(
        enrol.select("student_id", "course_id")
        .join(session_totals(sessions), "course_id", "left")
        .join(present_counts(marks, sessions), ["student_id", "course_id"], "left")
        .fillna(0, ["total_sessions", "sessions_present"]),
        threshold,
    ).select("student_id", "course_id", "total_sessions", "eligible")
    out = (
        enrol.join(final, ["student_id", "course_id"])
        .join(early_total, "course_id", "left")
        .join(early_present, ["student_id", "course_id"], "left")
        .join(early_absent, ["student_id", "course_id"], "left")
        .fillna(0, ["early_sessions", "early_present", "early_absent"])
        .where(F.col("eligible") != "N/A")
    )
    rate = F.when(F.col("early_sessions") > 0, F.col("early_present") / F.col("early_sessions")).otherwise(F.lit(0.0))
    return out.select(
        "student_id",
        "course_id",
        *[F.col(c).cast("double").alias(c) for c in ("early_sessions", "early_present", "early_absent")],
        rate.alias("early_rate"),
        F.col("total_sessions").cast("double").alias("total_sessions"),
        F.coalesce(F.col("level").cast("double"), F.lit(0.0)).alias("level"),
        "late_registration",
        (F.col("eligible") == "No").cast("double").alias("label"),
    )


def train(features: DataFrame, reg: float = 0.01):
    """Fit the scaling and logistic-regression pipeline."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )
    return pipeline.fit(features)


def predict(model, features: DataFrame) -> DataFrame:
    """``student_id, course_id, risk, predicted_ineligible, ineligible``."""
    scored = model.transform(features)
    return scored.select(
        "student_id",
        "course_id",
        vector_to_array("probability")[1].alias("risk"),
        (F.col("prediction") == 1.0).alias("predicted_ineligible"),
        (F.col("label") == 1.0).alias("ineligible"),
    )


def early_warning(t: Tables, early_days: int = 14, folds: int = 2) -> DataFrame:
    """A prediction for every enrolment that has sessions, by a model not trained on it.

    Enrolments fall into folds by a hash of student and course; each fold is
    scored by a model of all others.
    """
    features = materialize(enrolment_features(t, early_days))
    fold = F.pmod(F.xxhash64("student_id", "course_id"), F.lit(folds))
    scored = [predict(train(features.where(fold != k)), features.where(fold == k)) for k in range(folds)]
    return reduce(DataFrame.unionByName, scored)

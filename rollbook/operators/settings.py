"""The attendance threshold setting and the requests that change it.

Requests of kind ``set_threshold`` carry the new value as typed.  A value is
valid when, stripped, it parses as a number between 0 and 100 inclusive; it is
stored as DECIMAL(5,2), rounded half away from zero.  The last valid request
wins; with none the stored default 80.00 stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import strip
from rollbook.schema import DEFAULT_THRESHOLD

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITE = r"^[+-]?(?i:inf|infinity)$"
RANGE_ERROR = "Threshold must be between 0 and 100 (percent)."


def requests_of(change_request: DataFrame, *kinds: str) -> DataFrame:
    """Requests of the given kinds, exact repeats (same seq) once."""
    return change_request.where(F.col("kind").isin(*kinds)).dropDuplicates(["seq"])


def set_threshold(change_request: DataFrame) -> DataFrame:
    """One outcome per threshold request: ok, error, stored and returned values."""
    req = requests_of(change_request, "set_threshold")
    text = strip(F.col("args.threshold"))
    numeric = F.coalesce(text.rlike(NUMBER), F.lit(False))
    infinite = F.coalesce(text.rlike(INFINITE), F.lit(False))
    # Every digit that can matter: 35 places, with the sign taken from the text's double.
    value = F.when(numeric, text.try_cast("decimal(38,35)"))
    as_double = F.when(numeric, text.try_cast("double"))
    in_range = F.coalesce((value >= 0) & (value <= 100) & (as_double >= 0), F.lit(False))
    error = (
        F.when(~(numeric | infinite), F.lit("not_a_number"))
        .when(~in_range, F.lit(RANGE_ERROR))
    )
    return req.select(
        "seq",
        "kind",
        "target_id",
        error.isNull().alias("ok"),
        error.alias("error"),
        F.when(error.isNull(), value.cast("decimal(5,2)")).alias("stored"),
        F.when(error.isNull(), as_double).alias("returned"),
        "requested_at",
    )


def effective_threshold(change_request: DataFrame) -> DataFrame:
    """One row: the threshold in force after all requests, and how many applied.

    Only the last valid request matters, found with a max over (seq, value)
    rather than an ordered window, so it is a plain partial aggregate.
    """
    ok = set_threshold(change_request).where("ok")
    last = ok.agg(
        F.max(F.struct("seq", "stored")).alias("_last"), F.count(F.lit(1)).alias("changes")
    )
    return last.select(
        F.coalesce(F.col("_last.stored"), F.lit(DEFAULT_THRESHOLD).cast("decimal(5,2)")).cast("double").alias("threshold"),
        "changes",
    )


def stored_threshold(system_setting: DataFrame) -> Column:
    """The threshold that the settings table holds in row 1, or the default without that row."""
    row = system_setting.where("setting_id = 1").agg(F.max("attendance_threshold").cast("double").alias("threshold"))
    return row.select(F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))).scalar()


def threshold_state(change_request: DataFrame) -> DataFrame:
    """The settings table after the requests: one row, id 1."""
    ok = set_threshold(change_request).where("ok")
    last = ok.agg(F.max(F.struct("seq", "stored", "requested_at")).alias("_last"))
    return last.select(
        F.lit(1).cast("bigint").alias("setting_id"),
        F.coalesce(F.col("_last.stored"), F.lit(DEFAULT_THRESHOLD).cast("decimal(5,2)")).alias("attendance_threshold"),
        F.col("_last.requested_at").alias("updated_at"),
    )

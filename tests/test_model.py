"""The early-warning model beats always predicting the majority class on held-out enrolments."""

from pyspark.sql import functions as F

from rollbook.operators.early_warning import early_warning
from rollbook.sources.tables import load_tables


def test_held_out_accuracy_beats_majority(spark, medium):
    scored = early_warning(load_tables(spark, medium))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_ineligible") == F.col("ineligible")).cast("double")).alias("accuracy"),
        F.avg(F.col("ineligible").cast("double")).alias("positive"),
    ).first()
    majority = max(row.positive, 1 - row.positive)
    assert row.n > 100
    assert row.accuracy > majority

"""Invariants of the type-2 history and of the session-keyed listen fact."""

import datetime as dt

from pyspark.sql import Window, functions as F

from encore import queries


def test_history_has_one_current_version_and_no_overlaps(spark, smallest):
    hist = queries.user_history(spark, smallest)
    per_user = hist.groupBy("user_id").agg(
        F.sum(F.col("is_current").cast("int")).alias("current"))
    assert per_user.filter(F.col("current") != 1).count() == 0
    w = Window.partitionBy("user_id").orderBy("valid_from")
    gaps = (hist.withColumn("next_from", F.lead("valid_from").over(w))
            .filter(F.col("next_from").isNotNull()
                    & (F.col("valid_to") != F.col("next_from"))))
    assert gaps.count() == 0
    assert hist.select("surrogate_id").distinct().count() == hist.count()

from pyspark.sql import functions as F

from encore import queries
from encore.plans.reports import approx_distinct


def test_estimates_stay_within_bounds(spark, smallest):
    est = queries.approx_unique_users_per_track_day(spark, smallest)
    sessions = queries.oltp_sessions(spark, smallest).filter(F.col("track_id").isNotNull())
    exact = sessions.groupBy("track_id", F.to_date("start_session_time").alias("listen_date")) \
        .agg(F.count_distinct("user_id").alias("exact"))
    joined = est.join(exact, ["track_id", "listen_date"], "full_outer")
    assert joined.filter(F.col("exact").isNull() | F.col("unique_users_est").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("unique_users_est") - F.col("exact"))
                                / F.greatest(F.col("exact"), F.lit(1)))).first()[0]
    assert worst <= 0.05


def test_large_groups_stay_within_two_percent(spark):
    df = spark.range(0, 300_000).select((F.col("id") % 3).alias("g"),
                                        F.col("id").cast("string").alias("v"))
    for r in df.groupBy("g").agg(approx_distinct("v").alias("est")).collect():
        assert abs(r["est"] - 100_000) / 100_000 <= 0.02

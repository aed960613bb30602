"""Reports over small made-up sessions without a start time."""

import datetime as dt

from encore.plans import reports
from encore.schemas import LISTENING_SESSIONS

DAY = dt.datetime(2024, 3, 5, 8)


def sessions(spark):
    return spark.createDataFrame([("1", "U1", "T1", 10, DAY, "mobile", 1), ("2", "U1", "T1", 20, None, "mobile", 1)],
                                 LISTENING_SESSIONS.schema)


def test_months_and_days_leave_out_unknown_starts(spark):
    assert [tuple(r) for r in reports.monthly_summary(sessions(spark)).collect()] == [(3, 1, 1, 1, 10)]
    assert [tuple(r) for r in reports.daily_active_users(sessions(spark)).collect()] == [(DAY.date(), 1, 1)]


def test_agreement_names_unknown_days(spark):
    daily = reports.daily_listens_oltp(sessions(spark))
    stored = spark.createDataFrame([("T1", 2024, 3, 5, 1)], "track_id string, year int, month int, day int, total_listens long")
    devices = spark.createDataFrame([("mobile", 2)], "device string, usage_count long")
    genres = spark.createDataFrame([(None, 5)], "genre_name string, total_duration long")
    found = reports.model_agreement(daily, stored, devices, devices.withColumnRenamed("device", "device_type"),
                                    genres, genres.limit(0))
    assert sorted(map(tuple, found.collect())) == [("daily", "T1|<null>", 1, None), ("genre", "<null>", 5, None)]

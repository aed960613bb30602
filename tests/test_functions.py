import datetime as dt

from pyspark.sql import functions as F

from encore.functions import (
    date_key, date_key_text, genre_items, is_blank_unicode, parse_release_date, release_kind,
    round_half_away, track_age, trimmed_length,
)


def test_release_dates(spark):
    texts = ["2019-06-21", "1987", "1999-07", "", None, " 1987", "1987\n", "0000",
             "0000-01-01", "2021-02-30", "04/24/2008", "unknown", "2023-11-08\n", "１９８７"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["k"]) for r in df.select(
        "t", parse_release_date("t").alias("d"), release_kind("t").alias("k")).collect()}
    assert got["2019-06-21"] == (dt.date(2019, 6, 21), "full")
    assert got["1987"] == (dt.date(1987, 1, 1), "year")
    assert got["2021-02-30"] == (None, "error")
    for t in ["1999-07", "", None, " 1987", "1987\n", "0000", "0000-01-01", "04/24/2008",
              "unknown", "2023-11-08\n", "１９８７"]:
        assert got[t] == (None, "none"), t


def test_genre_items_keep_case_and_tabs(spark):
    df = spark.createDataFrame([(" rock ,, pop,",), ("  ",), (None,), ("Rock",), ("a,\t",),
                                ("música, Música",)], "g string")
    got = [r["i"] for r in df.select(genre_items("g").alias("i")).collect()]
    assert got == [["rock", "pop"], [], [], ["Rock"], ["a", "\t"], ["música", "Música"]]


def test_widths_ignore_trailing_spaces_only(spark):
    df = spark.createDataFrame([("ab  ",), (" ab",), ("ab\t",), ("ñé",)], "s string")
    assert [r[0] for r in df.select(trimmed_length("s")).collect()] == [2, 3, 3, 2]


def test_blank_is_unicode_white_space(spark):
    df = spark.createDataFrame([("",), (" \t\n",), ("　 ",), (" x ",), (None,)],
                               "s string")
    assert [r[0] for r in df.select(is_blank_unicode("s")).collect()] == [
        True, True, True, False, None]


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, -2), (2, -3), (3, None), (4, 1), (4, 2),
                                (4, 2), (4, 2)], "g int, v int")
    agg = (df.groupBy("g").agg(F.sum(F.col("v").cast("long")).alias("_sum"),
                               F.count("v").alias("_cnt"))
             .select("g", round_half_away("_sum", "_cnt").alias("m")))
    assert {r["g"]: r["m"] for r in agg.collect()} == {1: 3, 2: -3, 3: None, 4: 2}


def test_date_keys_and_age(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 23, 59, 59), dt.date(2019, 1, 1)),
                                (dt.datetime(2024, 1, 1, 0, 0), dt.date(2026, 5, 1)),
                                (None, None)], "t timestamp_ntz, r date")
    got = df.select(date_key("t"), date_key_text("t"), track_age("r")).collect()
    assert [tuple(r) for r in got] == [(20241230, "20241230", 5), (20240101, "20240101", -2),
                                      (None, None, None)]


def test_zone_free_literals_ignore_the_session_zone(spark):
    from encore.functions import ntz_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(ntz_literal(dt.datetime(2024, 7, 1)).alias("t")).first()
            assert got["t"] == dt.datetime(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Business reports over the normalised model and the warehouse.

Each report is a function of the tables it reads, so it runs the same over freshly computed
DataFrames or over a published store. The genre reports sum durations per track first and only
then fan out through the artist and genre links: a track held by a third of all sessions is then
one row in the fan-out joins, and the sums are the same because every (artist, genre) row of a
session carries the session's full duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from encore.functions.aggregates import round_half_away, sum_or_null


def _day(col: str = "start_session_time") -> F.Column:
    return F.to_date(F.col(col))


def daily_listens_oltp(listening_sessions: DataFrame) -> DataFrame:
    """Plays per track and calendar day; by day, then plays descending."""
    return (listening_sessions
            .groupBy("track_id", _day().alias("listen_date"))
            .agg(F.count(F.lit(1)).alias("listen_count"))
            .orderBy(F.col("listen_date").asc_nulls_last(), F.col("listen_count").desc(),
                     "track_id"))


def daily_listens_olap(fact_track_engagement: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Stored engagement rows with their calendar parts, not re-aggregated; by day."""
    return (fact_track_engagement.select("track_id", "date_key", "total_listens")
            .join(dim_date, "date_key")
            .select("track_id", "year", "month", "day", "total_listens")
            .orderBy("year", "month", "day", "track_id", "total_listens"))


def device_usage_oltp(listening_sessions: DataFrame) -> DataFrame:
    """Sessions per exact device value (null a group), most used first."""
    return (listening_sessions.groupBy("device")
            .agg(F.count(F.lit(1)).alias("usage_count"))
            .orderBy(F.col("usage_count").desc()))


def device_usage_olap(fact_listens: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Listen facts per device type, most used first."""
    per_id = fact_listens.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.join(dim_device, "device_id")
            .groupBy("device_type").agg(F.sum("n").alias("usage_count"))
            .orderBy(F.col("usage_count").desc()))


def _per_track_durations(df: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    extra = extra or []
    return (df.filter(F.col("track_id").isNotNull())
            .groupBy("track_id", *extra)
            .agg(sum_or_null("listen_duration").alias("_dur"),
                 F.count(F.lit(1)).alias("_plays")))


def track_genre_links(tracks: DataFrame, track_artists: DataFrame,
                      artist_genres: DataFrame) -> DataFrame:
    """(track_id, genre) rows, one per (artist, genre) pair of each known track's artists."""
    return (tracks.select("track_id")
            .join(track_artists, "track_id")
            .join(artist_genres, "artist_id")
            .select("track_id", F.col("genre_id").alias("genre_name")))


def genre_duration_oltp(listening_sessions: DataFrame, tracks: DataFrame,
                        track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Listening time per genre through each track's artists, longest first (null first)."""
    per_track = _per_track_durations(listening_sessions)
    links = track_genre_links(tracks, track_artists, artist_genres)
    return (per_track.join(links, "track_id")
            .groupBy("genre_name").agg(F.sum("_dur").alias("total_duration"))
            .orderBy(F.col("total_duration").desc_nulls_first()))


def genre_duration_olap(fact_listens: DataFrame, dim_track: DataFrame, dim_album: DataFrame,
                        dim_artist: DataFrame, bridge_artist_genre: DataFrame,
                        dim_genre: DataFrame) -> DataFrame:
    """Listening time per genre through each album's single artist, longest first."""
    per_track = _per_track_durations(fact_listens)
    chain = (dim_track.select("track_id", "album_id")
             .join(dim_album.select("album_id", "artist_id"), "album_id")
             .join(dim_artist.select("artist_id"), "artist_id")
             .join(bridge_artist_genre, "artist_id")
             .join(dim_genre.select("genre_id", "genre_name"), "genre_id")
             .select("track_id", "genre_name"))
    return (per_track.join(chain, "track_id")
            .groupBy("genre_name").agg(F.sum("_dur").alias("total_duration"))
            .orderBy(F.col("total_duration").desc_nulls_first()))


def engaged_track_count(fact_track_engagement: DataFrame) -> DataFrame:
    """Number of distinct non-null tracks with engagement rows."""
    return fact_track_engagement.agg(
        F.count_distinct("track_id").cast("long").alias("unique_tracks_count"))


# -- further reports over the normalised sessions -------------------------------------------------

def listening_by_country(listening_sessions: DataFrame, locations: DataFrame) -> DataFrame:
    """Plays, listening time and listeners per session location (unknown ids get no country)."""
    per_loc = (listening_sessions.groupBy("location_id")
               .agg(F.count(F.lit(1)).alias("plays"),
                    sum_or_null("listen_duration").alias("total_duration"),
                    F.count_distinct("user_id").alias("listeners")))
    return (per_loc.join(locations, "location_id", "left")
            .select("location_id", "country", "plays", "total_duration", "listeners"))


def device_usage_by_day(listening_sessions: DataFrame) -> DataFrame:
    """Plays and listening time per calendar day and exact device value."""
    return (listening_sessions.groupBy(_day().alias("listen_date"), "device")
            .agg(F.count(F.lit(1)).alias("plays"),
                 sum_or_null("listen_duration").alias("total_duration")))


def genre_duration_by_day(listening_sessions: DataFrame, tracks: DataFrame,
                          track_artists: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Listening time and joined rows per day and genre, through each track's artists."""
    per_track_day = _per_track_durations(listening_sessions, [_day().alias("listen_date")])
    links = track_genre_links(tracks, track_artists, artist_genres)
    return (per_track_day.join(links, "track_id")
            .groupBy("listen_date", "genre_name")
            .agg(F.sum("_dur").alias("total_duration"), F.sum("_plays").alias("plays")))


def monthly_summary(listening_sessions: DataFrame) -> DataFrame:
    """Plays, listeners, tracks and listening time per month of the session start, where it is known."""
    return (listening_sessions.where("start_session_time IS NOT NULL").groupBy(F.month("start_session_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners"),
                 F.count_distinct("track_id").alias("tracks"),
                 sum_or_null("listen_duration").alias("total_duration")))


def daily_active_users(listening_sessions: DataFrame) -> DataFrame:
    """Distinct listeners and plays per calendar day that has sessions."""
    return (listening_sessions.where("start_session_time IS NOT NULL").groupBy(_day().alias("listen_date"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("plays")))


def top_tracks_per_day(listening_sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k most played tracks of each day; ties by track_id in code-point order.

    Plays are counted per (day, track) first, so the ranking window sorts one row per track and
    day, never the sessions themselves; the limit per day is the report's definition.
    """
    plays = (listening_sessions.filter(F.col("track_id").isNotNull())
             .groupBy(_day().alias("listen_date"), "track_id")
             .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("listen_date").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (plays.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("listen_date", F.col("rank").cast("int"), "track_id", "plays"))


def approx_distinct(col: str, lg_k: int = 16) -> F.Column:
    """Estimated distinct non-null values of ``col`` with a DataSketches HLL sketch.

    While a group is small the sketch keeps a list of hashed values and counts them (nearly
    exact); past a few thousand values it switches to 2^lg_k registers (relative standard error
    1.04 / sqrt(2^lg_k), 0.4% at the default). Sketches merge, so partial aggregation works and
    the state per group stays bounded.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_unique_users_per_track_day(listening_sessions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct listeners per track and day."""
    return (listening_sessions.filter(F.col("track_id").isNotNull())
            .groupBy("track_id", _day().alias("listen_date"))
            .agg(approx_distinct("user_id", lg_k).alias("unique_users_est")))


def approx_daily_active_users(listening_sessions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct listeners per day."""
    return (listening_sessions.groupBy(_day().alias("listen_date"))
            .agg(approx_distinct("user_id", lg_k).alias("active_users_est")))


def approx_engaged_track_count(fact_track_engagement: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct tracks with engagement rows."""
    return fact_track_engagement.agg(approx_distinct("track_id", lg_k)
                                     .alias("unique_tracks_est"))


def model_agreement(oltp_daily: DataFrame, olap_daily: DataFrame, oltp_device: DataFrame,
                    olap_device: DataFrame, oltp_genre: DataFrame,
                    olap_genre: DataFrame) -> DataFrame:
    """Items where the normalised and warehouse answers to the same question differ."""

    def named(df):
        return df.withColumn("item", F.coalesce(F.col("item"), F.lit("<null>")))

    def compare(name, left, right):
        both = named(left).join(named(right), "item", "full_outer")
        differs = ~F.col("oltp_value").eqNullSafe(F.col("olap_value"))
        return both.filter(differs).select(
            F.lit(name).alias("check_name"), "item",
            F.col("oltp_value").cast("long"), F.col("olap_value").cast("long"))

    def day_item(track, day):
        return F.concat_ws("|", *[F.coalesce(c, F.lit("<null>")) for c in (track, day)])

    daily_l = oltp_daily.select(
        day_item(F.col("track_id"), F.date_format("listen_date", "yyyyMMdd")).alias("item"),
        F.col("listen_count").alias("oltp_value"))
    daily_r = (olap_daily.groupBy("track_id", "year", "month", "day")
               .agg(F.sum("total_listens").alias("olap_value"))
               .select(day_item(F.col("track_id"),
                                F.format_string("%04d%02d%02d", "year", "month", "day"))
                       .alias("item"), "olap_value"))
    dev_l = oltp_device.select(F.col("device").alias("item"), F.col("usage_count")
                               .alias("oltp_value"))
    dev_r = olap_device.select(F.col("device_type").alias("item"), F.col("usage_count")
                               .alias("olap_value"))
    gen_l = oltp_genre.select(F.col("genre_name").alias("item"), F.col("total_duration")
                              .alias("oltp_value"))
    gen_r = olap_genre.select(F.col("genre_name").alias("item"), F.col("total_duration")
                              .alias("olap_value"))
    return (compare("daily", daily_l, daily_r)
            .unionByName(compare("device", dev_l, dev_r))
            .unionByName(compare("genre", gen_l, gen_r)))



def listener_retention(listening_sessions: DataFrame) -> DataFrame:
    """Per month: distinct listeners, and how many of them listen again the next month.

    Sessions are reduced to distinct (user, month) pairs first; the month-to-month match is an
    equi-join of those pairs on the user and the following month.
    """
    active = (listening_sessions.filter(F.col("user_id").isNotNull()
                                        & F.col("start_session_time").isNotNull())
              .select("user_id", F.trunc(F.to_date("start_session_time"), "month")
                      .alias("month_start"))
              .distinct())
    following = active.select("user_id", F.add_months("month_start", -1).alias("month_start"),
                              F.lit(True).alias("_again"))
    joined = active.join(following, ["user_id", "month_start"], "left")
    return (joined.groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("listeners"),
                 F.count("_again").alias("retained"))
            .withColumn("retention", F.round(F.col("retained") / F.col("listeners"), 6))
            .select("month_start", "listeners", "retained", "retention"))


def user_listening_profile(listening_sessions: DataFrame) -> DataFrame:
    """Per listener: plays, listening time, distinct tracks, favourite device, first and last play.

    The favourite device is the most played device name (exact text, ties to the smallest name,
    sessions without a device ignored), found from per-(user, device) counts.
    """
    s = listening_sessions.filter(F.col("user_id").isNotNull())
    per_device = (s.filter(F.col("device").isNotNull())
                  .groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n")))
    favourite = per_device.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_plays"), F.col("device"))).alias("_best"))
    totals = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        sum_or_null("listen_duration").alias("total_duration"),
        F.count_distinct("track_id").alias("tracks"),
        F.min("start_session_time").alias("first_play"),
        F.max("start_session_time").alias("last_play"))
    return totals.join(favourite, "user_id", "left").select(
        "user_id", "plays", "total_duration", "tracks",
        F.col("_best.device").alias("favourite_device"), "first_play", "last_play")


def track_listening_profile(listening_sessions: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per catalogue track: plays, listeners, listening time and average completion.

    ``completion_permille`` is the mean share of the track listened per session with a known
    duration, in thousandths of the track length (listen_duration is in seconds, duration_ms in
    milliseconds), rounded half away from zero with integer arithmetic; null when the track
    length is unknown or not positive, or no session has a duration. Sessions are aggregated per
    track before the join, so a hot track is one row in it.
    """
    per_track = (listening_sessions.filter(F.col("track_id").isNotNull())
                 .groupBy("track_id")
                 .agg(F.count(F.lit(1)).alias("plays"),
                      F.count_distinct("user_id").alias("listeners"),
                      sum_or_null("listen_duration").alias("total_duration"),
                      F.count("listen_duration").alias("_timed")))
    joined = (tracks.select("track_id", "popularity", "duration_ms")
              .join(per_track, "track_id", "left")
              .withColumn("_num", F.col("total_duration") * F.lit(1_000_000))
              .withColumn("_den", F.col("_timed") * F.col("duration_ms").cast("long")))
    known = (F.col("duration_ms") > 0) & (F.col("_timed") > 0)
    return joined.select(
        "track_id", "popularity",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"),
        "total_duration",
        F.when(known, round_half_away("_num", "_den")).cast("long").alias("completion_permille"))


def usage_cube(fact_listens: DataFrame, dim_user: DataFrame, dim_location: DataFrame, dim_device: DataFrame) -> DataFrame:
    """Plays, listening time and listeners by month, country and device, with every subtotal.

    Facts are summed per listener before the eight groupings multiply the rows.
    """
    by = ["month", "country", "device_type"]
    per_version = (fact_listens.groupBy("user_sk", F.expr("date_key DIV 100").cast("int").alias("month"), "location_id", "device_id")
                   .agg(F.count("*").alias("plays"), sum_or_null("listen_duration").alias("duration")))
    per_user = (per_version.join(dim_location.select("location_id", "country"), "location_id")
                .join(dim_device, "device_id")
                .join(dim_user.select(F.col("surrogate_id").alias("user_sk"), "user_id"), "user_sk")
                .groupBy(*by, "user_id").agg(F.sum("plays").alias("plays"), F.sum("duration").alias("duration")))
    left_out = {"all_months": "month", "all_countries": "country", "all_devices": "device_type"}
    return per_user.cube(*by).agg(*[(F.grouping(c) == 1).alias(name) for name, c in left_out.items()],
                                  F.sum("plays").alias("plays"), F.sum("duration").alias("total_duration"),
                                  F.count_distinct("user_id").alias("listeners"))

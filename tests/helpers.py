"""Builders of small feed tables for tests; every value in them is made up for the tests."""

from __future__ import annotations

import datetime as dt

from encore.schemas import CATALOG_FEED, LOCATIONS_FEED, SESSIONS_FEED, USERS_FEED
from encore.sources.feeds import Feeds


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


def catalog_row(track, album="AL1", artist="AR1", batch=1, title="Song", genres="rock",
                release="2019-06-21", popularity=50, duration=200000, artist_name="Artist",
                album_title="Album"):
    return (track, title, album, "x", popularity, duration, album_title, artist, release,
            artist_name, genres, batch)


def user_row(user, batch=1, name="name", gender="F", birthdate=dt.date(1990, 1, 1), location=1):
    return (user, name, gender, birthdate, location, batch)


def session_row(sid, user="U1", track="T1", batch=1, when=None, device="mobile", duration=100,
                location=1):
    return (sid, user, when or ts(5), device, track, duration, location, batch)


def feeds(spark, catalog=(), users=(), sessions=(), locations=((1, "Testland"),)) -> Feeds:
    return Feeds(spark.createDataFrame(list(catalog), CATALOG_FEED.schema),
                 spark.createDataFrame(list(users), USERS_FEED.schema),
                 spark.createDataFrame(list(sessions), SESSIONS_FEED.schema),
                 spark.createDataFrame(list(locations), LOCATIONS_FEED.schema))


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))

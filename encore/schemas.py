"""Table specifications of the three layers: raw feeds, normalised tables and warehouse.

Each spec names its columns with their Spark types, its key, and the text widths that the
loaders enforce. Widths count characters (code points) with trailing spaces ignored, the way a
relational VARCHAR(n) column accepts a value whose excess is only spaces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _spec(name, cols, key=(), widths=None):
    return TableSpec(name, tuple(cols), tuple(key), dict(widths or {}))


# ---------------------------------------------------------------------------
# Raw feeds as they arrive: one file per feed and load_batch (country_feed is one file).
# ---------------------------------------------------------------------------

CATALOG_FEED = _spec(
    "track_catalog",
    [("track_id", S), ("song_title", S), ("album_id", S), ("release_date_x", S),
     ("popularity", I), ("duration_ms", I), ("album_title", S), ("artist_id", S),
     ("release_date_y", S), ("artist_name", S), ("genres", S), ("load_batch", I)],
    key=("track_id",),
    # staging widths: ids 50, titles, names and genre lists 100
    widths={"track_id": 50, "album_id": 50, "artist_id": 50, "song_title": 100,
            "album_title": 100, "artist_name": 100, "genres": 100},
)

USERS_FEED = _spec(
    "listener_feed",
    [("user_id", S), ("username", S), ("gender", S), ("birthdate", D), ("location", I),
     ("load_batch", I)],
    key=("user_id",),
    widths={"user_id": 50, "username": 100, "gender": 1},
)

SESSIONS_FEED = _spec(
    "session_feed",
    [("session_id", L), ("user_id", S), ("start_session_time", TS), ("device", S),
     ("track_id", S), ("listen_duration", I), ("location_id", I), ("load_batch", I)],
    key=("session_id",),
    widths={"user_id": 50, "track_id": 50, "device": 50},
)

LOCATIONS_FEED = _spec(
    "country_feed",
    [("location_id", I), ("country", S)],
    key=("location_id",),
    widths={"country": 50},
)

FEEDS = {s.name: s for s in (CATALOG_FEED, USERS_FEED, SESSIONS_FEED, LOCATIONS_FEED)}

# Warehouse-side widths that are narrower than the staging ones.
WAREHOUSE_WIDTHS = {"listener_feed": {"username": 50}}

# ---------------------------------------------------------------------------
# Normalised layer.
# ---------------------------------------------------------------------------

TRACKS = _spec("tracks", [("track_id", S), ("song_title", S), ("popularity", I), ("duration_ms", I)],
               key=("track_id",))
ARTISTS = _spec("artists", [("artist_id", S), ("artist_name", S)], key=("artist_id",))
ALBUMS = _spec("albums", [("album_id", S), ("album_title", S), ("release_date", D)],
               key=("album_id",))
GENRES = _spec("genres", [("genre_name", S)], key=("genre_name",))
LOCATIONS = _spec("locations", [("location_id", I), ("country", S)], key=("location_id",))
USERS = _spec("users", [("user_id", S), ("username", S), ("gender", S), ("birthdate", D),
                        ("location_id", I)], key=("user_id",))
TRACK_ARTISTS = _spec("track_artists", [("track_id", S), ("artist_id", S)],
                      key=("track_id", "artist_id"))
TRACK_ALBUMS = _spec("track_albums", [("track_id", S), ("album_id", S)],
                     key=("track_id", "album_id"))
ARTIST_GENRES = _spec("artist_genres", [("artist_id", S), ("genre_id", S)],
                      key=("artist_id", "genre_id"))
LISTENING_SESSIONS = _spec(
    "listening_sessions",
    [("session_id", S), ("user_id", S), ("track_id", S), ("listen_duration", I),
     ("start_session_time", TS), ("device", S), ("location_id", I)],
    key=("session_id",),
)

# Parents before children: the order in which the first job writes its tables.
NORMALISED = (TRACKS, ARTISTS, ALBUMS, GENRES, LOCATIONS, USERS, TRACK_ARTISTS, TRACK_ALBUMS,
              ARTIST_GENRES, LISTENING_SESSIONS)

# ---------------------------------------------------------------------------
# Warehouse layer.
# ---------------------------------------------------------------------------

DIM_ARTIST = _spec("dim_artist", [("artist_id", S), ("artist_name", S)], key=("artist_id",))
DIM_GENRE = _spec("dim_genre", [("genre_id", S), ("genre_name", S)], key=("genre_id",),
                  widths={"genre_id": 50, "genre_name": 100})
BRIDGE_ARTIST_GENRE = _spec("bridge_artist_genre", [("artist_id", S), ("genre_id", S)],
                            key=("artist_id", "genre_id"))
DIM_ALBUM = _spec("dim_album", [("album_id", S), ("album_title", S), ("release_date", D),
                                ("artist_id", S)], key=("album_id",))
DIM_TRACK = _spec("dim_track", [("track_id", S), ("song_title", S), ("popularity", I),
                                ("duration_ms", I), ("album_id", S)], key=("track_id",))
DIM_LOCATION = _spec("dim_location", [("location_id", I), ("country", S)], key=("location_id",))
DIM_DEVICE = _spec("dim_device", [("device_id", I), ("device_type", S)], key=("device_id",))
DIM_DATE = _spec("dim_date", [("date_key", I), ("year", I), ("month", I), ("day", I)],
                 key=("date_key",))
DIM_USER = _spec(
    "dim_user",
    [("surrogate_id", I), ("user_id", S), ("username", S), ("gender", S), ("birthdate", D),
     ("location_id", I), ("valid_from", TS), ("valid_to", TS), ("is_current", B)],
    key=("surrogate_id",),
    widths={"username": 50},
)
FACT_LISTENS = _spec(
    "fact_listens",
    [("listen_id", L), ("user_sk", I), ("track_id", S), ("date_key", I), ("device_id", I),
     ("location_id", I), ("listen_duration", I)],
    key=("listen_id",),
)
FACT_LISTENS_BY_SESSION = _spec(
    "fact_listens_by_session",
    [("session_id", S), ("listen_id", L), ("user_sk", I), ("track_id", S), ("date_key", I),
     ("device_id", I), ("location_id", I), ("listen_duration", I)],
    key=("session_id",),
)
FACT_TRACK_ENGAGEMENT = _spec(
    "fact_track_engagement",
    [("track_id", S), ("date_key", I), ("total_listens", I), ("avg_listen_duration", I),
     ("total_listen_duration", L), ("unique_users", I), ("track_age_in_2024", I),
     ("location_id", I), ("device_id", I)],
    key=("track_id", "date_key", "location_id", "device_id"),
)

# Dimensions before facts: the order in which the second job writes its tables.
WAREHOUSE = (DIM_ARTIST, DIM_GENRE, BRIDGE_ARTIST_GENRE, DIM_ALBUM, DIM_TRACK, DIM_LOCATION,
             DIM_DEVICE, DIM_DATE, DIM_USER, FACT_LISTENS, FACT_TRACK_ENGAGEMENT)

ALL_TABLES = {s.name: s for s in NORMALISED + WAREHOUSE + (FACT_LISTENS_BY_SESSION,)}

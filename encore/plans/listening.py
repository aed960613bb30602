"""Analyses of who listens to what: sittings, audiences and stale popularity values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from encore.operators.running import with_earlier_totals
from encore.operators.surrogate import ordered_ids
from encore.session import checkpoint_root

PAUSE = dt.timedelta(minutes=30)
#: Artists of one listener that are passed on together in one row.
BLOCK_ARTISTS = 256
#: Listeners of more artists than that whose pairs of artists are not listed.
KEENEST = 4
#: Listeners from which on an artist's counts are taken in several parts.
POPULAR = 100_000
RELATED = 10


def listening_sittings(sessions: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each listener's plays in sittings: stretches without more than ``pause`` of silence.

    A play lasts from its start for its duration; it opens a sitting if it starts more than
    ``pause`` after the latest end of all earlier plays. A listener's plays are split by day, and
    only the latest end of each day passes on, so an account with very many plays is no single task.
    """
    plays = sessions.where("user_id IS NOT NULL AND start_session_time IS NOT NULL").select(
        "user_id", "track_id", F.col("start_session_time").alias("start"),
        F.to_date("start_session_time").alias("day"),
        (F.col("start_session_time") + F.make_dt_interval(
            secs=F.greatest(F.coalesce("listen_duration", F.lit(0)), F.lit(0)))).alias("end"))
    plays = with_earlier_totals(plays, ["user_id"], "day", [F.col("start")], {"end": "max"})
    opens = F.col("end_before").isNull() | (F.col("start") > F.col("end_before") + F.lit(pause))
    plays = with_earlier_totals(plays.withColumn("opened", F.when(opens, F.col("start"))).drop("end_before"),
                                ["user_id"], "day", [F.col("start"), F.col("opened").asc_nulls_last()], {"opened": "max"})
    return (plays.groupBy("user_id", F.coalesce("opened", "opened_before").alias("sitting_start"))
            .agg(F.max("end").alias("sitting_end"), F.count("*").alias("plays"),
                 F.count_distinct("track_id").alias("tracks")))


def concurrent_plays(sessions: DataFrame) -> DataFrame:
    """Listeners with two or more plays running at one moment: their highest number, and where it ran.

    Starts add a play and ends take one away; the running sum after all changes of a moment is the
    number of plays. Sums are taken by day first, so an account with very many plays is no single task.
    """
    plays = sessions.where("user_id IS NOT NULL AND start_session_time IS NOT NULL AND listen_duration > 0").select(
        "user_id", F.col("start_session_time").alias("start"), "device", "location_id",
        (F.col("start_session_time") + F.make_dt_interval(secs=F.col("listen_duration"))).alias("end"))
    changes = (plays.select("user_id", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                                                         F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("c"))
               .groupBy("user_id", "c.at").agg(F.sum("c.n").alias("n")).withColumn("day", F.to_date("at")))
    running = with_earlier_totals(changes, ["user_id"], "day", [F.col("at")], {"n": "sum"})
    peaks = (running.groupBy("user_id")
             .agg(F.min(F.struct((-F.col("n_before") - F.col("n")).alias("fewer"), "at")).alias("peak"))
             .select("user_id", (-F.col("peak.fewer")).alias("peak_plays"), F.col("peak.at").alias("peak_start"))
             .where("peak_plays > 1"))
    return (plays.join(peaks, "user_id").where("start <= peak_start AND end > peak_start")
            .groupBy("user_id", "peak_plays", "peak_start")
            .agg(F.count_distinct("device").alias("devices"), F.count_distinct("location_id").alias("locations")))


def _ranks(tracks: DataFrame, column: str) -> DataFrame:
    """1 plus the number of tracks with a higher value, per value of a column.

    Only the counts per different value are put in order, never the tracks themselves.
    """
    counts = tracks.groupBy(column).agg(F.count("*").alias("n")).withColumn("part", -F.floor(F.col(column) / 1024))
    ranks = with_earlier_totals(counts, [], "part", [F.col(column).desc()], {"n": "sum"})
    return ranks.select(column, (F.col("n_before") + 1).alias(f"{column}_rank"))


def track_popularity_drift(tracks: DataFrame, sessions: DataFrame, stale_share: float = 0.5) -> DataFrame:
    """Each track's rank by catalogue popularity against its rank by plays.

    ``drift`` is positive when a track is played more than its popularity suggests; a track is
    ``stale`` when the drift exceeds ``stale_share`` of all tracks that have a popularity.
    """
    plays = sessions.groupBy("track_id").agg(F.count("*").alias("plays"))
    rows = (tracks.select("track_id", "popularity").join(plays, "track_id", "left")
            .withColumn("plays", F.coalesce("plays", F.lit(0))))
    compared = rows.where("popularity IS NOT NULL")
    total = compared.agg(F.count("*").alias("compared"))
    drift = F.col("popularity_rank") - F.col("plays_rank")
    return (rows.join(_ranks(compared, "popularity"), "popularity", "left").join(_ranks(compared, "plays"), "plays", "left")
            .withColumn("plays_rank", F.when(F.col("popularity").isNotNull(), F.col("plays_rank")))
            .join(F.broadcast(total))  # one row
            .select("track_id", "popularity", "plays", "popularity_rank", "plays_rank", drift.alias("drift"),
                    (F.abs(drift) > F.col("compared") * stale_share).alias("stale")))


def _numbered_artists(listeners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Artists with their listeners ``n`` and a number ``place``, and all but the keenest listeners.

    A listener of very many artists puts every two of them together. Up to ``KEENEST`` such listeners
    are therefore left out and become bits of each artist's ``keen``. Numbers go by ``keen``, then from
    small to large audiences, then by ``artist``.
    """
    keenest = (listeners.where(F.size("artists") > BLOCK_ARTISTS).select("user_id", F.size("artists").alias("n"))
               .orderBy(F.col("n").desc(), "user_id").limit(KEENEST)
               .agg(F.collect_list("user_id").alias("ids")).select(F.posexplode("ids").alias("bit", "user_id")))
    heard = listeners.join(F.broadcast(keenest), "user_id", "left")
    artists = (heard.select("bit", F.explode("artists").alias("artist")).groupBy("artist")
               .agg(F.count("*").alias("n"), F.expr("coalesce(bit_or(shiftleft(1, bit)), 0)").alias("keen")))
    places = ordered_ids(artists, [F.col("keen"), F.col("n"), F.col("artist")], "place")
    return places, heard.where("bit IS NULL").select("user_id", "artists")


def _met_artists(listeners: DataFrame, places: DataFrame, most: int) -> DataFrame:
    """(place, other, shared) of artists with common ``listeners``, the keenest counted too.

    Each artist gets the lists of its listeners' artists and counts them. Of the others with equally
    many shared listeners and the same keen ones, only the ``most`` of smallest audience can be nearest.
    """
    kinds = places.groupBy("keen").agg(F.min("place").alias("first")).orderBy("first").collect()  # 2 ** KEENEST at most
    firsts, keen = (np.array([r[c] for r in kinds], dtype=np.int64) for c in ("first", "keen"))
    ones = np.array([bin(i).count("1") for i in range(2 ** KEENEST)])

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        place = key[0].as_py()
        lists = [chunk.flatten().to_numpy() for chunk in rows["theirs"].chunks]
        others, shared = np.unique(np.concatenate(lists), return_counts=True)
        others, shared = others[others != place], shared[others != place]
        kind = np.searchsorted(firsts, others, "right") - 1
        shared = shared + ones[keen[kind] & keen[np.searchsorted(firsts, place, "right") - 1]]
        order = np.lexsort((others, kind, shared))
        others, kind, shared = others[order], kind[order], shared[order]
        near = np.ones(len(others), dtype=bool)
        near[most:] = (shared[most:] != shared[:-most]) | (kind[most:] != kind[:-most])
        return pa.table({"place": pa.array(np.full(near.sum(), place), pa.int32()),
                         "other": pa.array(others[near], pa.int32()), "shared": pa.array(shared[near], pa.int64())})

    numbers = F.broadcast(places.select("artist", "place"))  # two integers per artist
    lists = (listeners.where("size(artists) > 1").select("user_id", F.explode("artists").alias("artist"))
             .join(numbers, "artist").groupBy("user_id").agg(F.collect_list("place").alias("mine")))
    blocks = F.expr(f"transform(sequence(0, size(mine) - 1, {BLOCK_ARTISTS}), i -> slice(mine, i + 1, {BLOCK_ARTISTS}))")
    popular = places.where(F.col("n") >= POPULAR).select("place", F.expr(f"int(n DIV {POPULAR}) + 1").alias("parts"))
    rows = (lists.select("mine", F.explode(blocks).alias("theirs")).select(F.explode("mine").alias("place"), "theirs")
            .join(F.broadcast(popular), "place", "left")
            .select("place", "theirs", "parts", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")).alias("part"))
            .withColumn("theirs", F.expr("if(parts IS NULL, theirs, filter(theirs, t -> t % parts = part))")))
    return rows.select("place", "part", "theirs").groupBy("place", "part").applyInArrow(
        count, "place int, other int, shared long")


def _met_through_keenest(places: DataFrame, most: int) -> DataFrame:
    """(place, other, shared) of the nearest artists, were the keenest listeners the only ones.

    Artists of the same keen listeners differ only in their audience, so the smallest of each kind do.
    """
    marked = places.where("keen != 0")
    smallest = Window.partitionBy("keen").orderBy("place")
    few = marked.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= most + 1)
    nearest = Window.partitionBy("mine", "shared").orderBy("n", "artist")
    near = (marked.select(F.col("keen").alias("mine")).distinct().crossJoin(few)
            .withColumn("shared", F.expr("bigint(bit_count(mine & keen))")).where("shared > 0")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most + 1)
            .select(F.col("mine").alias("keen"), F.col("place").alias("other"), "shared"))
    return marked.join(F.broadcast(near), "keen").where("place != other").select("place", "other", "shared")


def related_artists(sessions: DataFrame, track_artists: DataFrame, most: int = RELATED) -> DataFrame:
    """For each artist the artists whose audience is most alike, by shared over joint listeners.

    Artists are numbered in code-point order first, so pairs are two integers and ties go by number.
    """
    plays = sessions.where("user_id IS NOT NULL AND track_id IS NOT NULL").select("user_id", "track_id")
    links = track_artists.where("artist_id IS NOT NULL")
    numbers = ordered_ids(links.select("artist_id").distinct(), [F.col("artist_id").asc()], "artist")
    listeners = (plays.join(links.join(numbers, "artist_id").select("track_id", "artist"), "track_id")
                 .groupBy("user_id").agg(F.collect_set("artist").alias("artists")))
    checkpoint_root(sessions.sparkSession)
    places, others = _numbered_artists(listeners.checkpoint())
    # artists that meet in both ways have all their shared listeners in the first
    met = (_met_artists(others, places, most).unionByName(_met_through_keenest(places, most))
           .groupBy("place", "other").agg(F.max("shared").alias("shared")))
    named = places.join(numbers, "artist").select("place", "artist", "artist_id", "n")
    pairs = (met.join(named, "place")
             .join(named.select(F.col("place").alias("other"), F.col("artist").alias("related"), F.col("n").alias("n_related"),
                                F.col("artist_id").alias("related_artist_id")), "other")
             .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("n_related") - F.col("shared"))))
    best = Window.partitionBy("artist").orderBy(F.col("similarity").desc(), "related")
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("artist_id", "rank", "related_artist_id", F.col("shared").alias("shared_listeners"), "similarity"))

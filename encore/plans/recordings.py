"""Catalogue tracks that are one recording released under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from encore.operators.components import connected_components
from encore.operators.running import with_earlier_totals

TOLERANCE_MS = 2000


def same_recording(tracks: DataFrame, track_artists: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Links (``a``, ``b``) between tracks of one artist, title and nearly one length.

    Tracks of one artist and title are put in order of their length. A step of more than the
    tolerance begins a new stretch, and every track is linked to the smallest one of its stretch.
    """
    titled = (tracks.select("track_id", F.lower(F.trim("song_title")).alias("title"), "duration_ms")
              .where("title != '' AND duration_ms IS NOT NULL")
              .join(track_artists.where("artist_id IS NOT NULL").distinct(), "track_id"))
    group = ["artist_id", "title"]
    lengths = titled.select(*group, "duration_ms", F.floor(F.col("duration_ms") / 1_000_000).alias("part")).distinct()
    order = [F.col("duration_ms")]
    lengths = with_earlier_totals(lengths, group, "part", order, {"duration_ms": "max"})
    step = F.col("duration_ms").cast("long") - F.col("duration_ms_before")
    lengths = lengths.withColumn("begins", F.when(step.isNull() | (step > tolerance_ms), F.col("duration_ms")))
    lengths = with_earlier_totals(lengths, group, "part", order, {"begins": "max"})
    stretches = titled.join(lengths.select(*group, "duration_ms", F.coalesce("begins", "begins_before").alias("stretch")),
                            [*group, "duration_ms"])
    first = stretches.groupBy(*group, "stretch").agg(F.min("track_id").alias("b"))
    return stretches.join(first, [*group, "stretch"]).select(F.col("track_id").alias("a"), "b")


def recordings(tracks: DataFrame, track_artists: DataFrame, sessions: DataFrame,
               tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Each track's recording, named after its smallest track, with its number of tracks and plays.

    Two tracks match if they share an artist, their titles agree but for case and outer spaces, and
    their lengths differ by at most the tolerance. Chains of matches are one recording.
    """
    groups = connected_components(same_recording(tracks, track_artists, tolerance_ms))
    plays = sessions.groupBy("track_id").agg(F.count("*").alias("plays"))
    rows = (tracks.select("track_id").join(groups.withColumnRenamed("node", "track_id"), "track_id", "left")
            .join(plays, "track_id", "left")
            .select("track_id", F.coalesce("component", "track_id").alias("recording_id"), "plays"))
    totals = rows.groupBy("recording_id").agg(F.count("*").alias("n_tracks"),
                                              F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"))
    return rows.drop("plays").join(totals, "recording_id").select("track_id", "recording_id", "n_tracks", "plays")

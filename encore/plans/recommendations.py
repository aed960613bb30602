"""New tracks for every listener, learned from which listeners play which tracks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from encore.functions.dates import ntz_literal
from encore.operators.surrogate import ordered_ids
from encore.session import scratch_path

RECOMMENDED = 10
RANK, ROUNDS, SEED = 4, 8, 7
#: Intervals of each coordinate of a direction; tracks that set the bounds; rows of a scored block.
INTERVALS, LONGEST, BLOCK = 64, 20_000, 2048


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, RANK)


def _bounds(cells: pa.Table | pa.RecordBatch, tracks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each track with any direction in each cell."""
    low, high = _matrix(cells.column("low")), _matrix(cells.column("high"))
    middle, spread = (low + high) / 2 @ tracks.T, (high - low) / 2 @ np.abs(tracks).T
    slack = 1e-5 * np.linalg.norm(tracks, axis=1)  # scores are single precision
    return middle - spread - slack, middle + spread + slack


def best_unheard(listeners: DataFrame, tracks: DataFrame, most: int) -> DataFrame:
    """The ``most`` tracks of highest score among those a listener did not play, for each listener.

    ``listeners`` has ``listener``, ``features`` and ``own`` (the tracks played), ``tracks`` has
    ``track`` and ``features``; a score is the product of the two features. Scoring all pairs would
    grow with the product of both tables. So listeners of similar direction and length of history
    form a cell, and bounds over the cell tell which tracks can be among the best of any of its
    listeners. Only these are scored, which loses none.
    """
    spark = listeners.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    path = scratch_path(spark, "directions")
    (listeners.withColumn("length", length)
     .withColumn("unit", F.transform("features", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)))
     .withColumn("cell", F.xxhash64(F.floor(F.log2(F.size("own"))), F.transform("unit", lambda x: F.floor(x * INTERVALS / 2))))
     .write.parquet(path))
    placed = spark.read.parquet(path)
    cells = placed.groupBy("cell").agg(
        F.array(*[F.min(F.col("unit")[i]) for i in range(RANK)]).alias("low"),
        F.array(*[F.max(F.col("unit")[i]) for i in range(RANK)]).alias("high"),
        F.max(F.size("own")).alias("longest"), F.count("*").alias("listeners"))
    longest = _matrix(tracks.orderBy(length.desc(), "track").limit(LONGEST).select("features").toArrow().column("features"))

    def with_least(batches):
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                sure, _ = _bounds(part, longest)
                wanted = part.column("longest").to_numpy() + most
                least = [np.partition(row, -n)[-n] if n <= len(row) else -np.inf for row, n in zip(sure, wanted)]
                yield part.append_column("least", pa.array(least, pa.float64()))

    # a fixed grid has so many cells at most, however many listeners there are
    known = cells.repartition(parts, "cell").mapInArrow(with_least, "cell long, low array<double>, high array<double>, longest int, listeners long, least double").toArrow().sort_by("least")
    least = known.column("least").to_numpy()

    def candidates(batches):
        for batch in batches:
            features = _matrix(batch.column("features"))
            reach = np.linalg.norm(features, axis=1) * (1 + 1e-5)  # no score with a direction is greater
            for at in range(0, len(least), 256):
                near = np.flatnonzero(reach >= least[at])
                if len(near) == 0:
                    break
                part = known.slice(at, 256)
                cell, track = np.nonzero(_bounds(part, features[near])[1] >= least[at:at + 256, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("cell").to_numpy()[cell]), *[batch.column(c).take(pa.array(near[track])) for c in ("track", "features")]],
                    ["cell", "track", "features"])

    path = scratch_path(spark, "candidates")
    (tracks.select("track", "features").repartition(parts, "track")
     .mapInArrow(candidates, "cell long, track int, features array<float>").write.parquet(path))
    found = spark.read.parquet(path)
    # blocks of listeners meet blocks of tracks, so that no cell is one task's work
    sizes = (found.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("slots"))
             .join(cells.select("cell", F.ceil(F.col("listeners") * F.greatest(F.lit(1), F.col("longest") / 64) / BLOCK).alias("blocks")), "cell"))
    part = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = placed.join(sizes, "cell").select("cell", part("listener", "blocks").alias("block"), spread("slots").alias("slot"), "listener", "features", "own")
    offered = found.join(sizes, "cell").select("cell", spread("blocks").alias("block"), part("track", "slots").alias("slot"), "track", "features")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("track")
        track = right.column("track").to_numpy()
        out = []
        if left.num_rows and right.num_rows:
            scores = np.zeros((left.num_rows, right.num_rows), np.float32)
            for x, y in zip(_matrix(left.column("features")).T, _matrix(right.column("features")).T):
                scores += np.multiply.outer(x.astype(np.float32), y.astype(np.float32))  # rounded as the model's own scores are
            own = left.column("own").combine_chunks()
            row, played = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()), own.flatten().to_numpy()
            at = np.minimum(np.searchsorted(track, played), len(track) - 1)
            hit = track[at] == played
            scores[row[hit], at[hit]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
            top = np.take_along_axis(scores, best, axis=1)
            row, column = np.nonzero(top > -np.inf)
            out = [left.column("listener").to_numpy()[row], track[best[row, column]], top[row, column].astype(np.float64)]
        return pa.table(dict(zip(("listener", "track", "score"), out or [pa.array([], t) for t in (pa.int32(), pa.int32(), pa.float64())])))

    keys = ("cell", "block", "slot")
    return (asked.groupBy(*keys).cogroup(offered.groupBy(*keys))
            .applyInArrow(score, "listener int, track int, score double"))


def recommend_tracks(sessions: DataFrame, until: dt.datetime, most: int = RECOMMENDED) -> DataFrame:
    """``most`` tracks per listener that others played before ``until`` and the listener did not.

    Listeners and tracks get factors by alternating least squares over plays; the score is their
    product. Columns: ``user_id``, ``rank``, ``track_id`` and ``score``; there are fewer rows only if
    fewer such tracks exist.
    """
    spark = sessions.sparkSession
    heard = (sessions.where(F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
                            & (F.col("start_session_time") < ntz_literal(until)))
             .groupBy("user_id", "track_id").agg(F.count("*").alias("plays")))
    path = scratch_path(spark, "heard")
    heard.write.parquet(path)
    heard = spark.read.parquet(path)
    listeners = ordered_ids(heard.select("user_id").distinct(), [F.col("user_id").asc()], "listener")
    tracks = ordered_ids(heard.select("track_id").distinct(), [F.col("track_id").asc()], "track")
    plays = heard.join(listeners, "user_id").join(tracks, "track_id").select("listener", "track", F.col("plays").cast("float").alias("plays"))
    if listeners.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, track_id string, score double")
    model = ALS(rank=RANK, maxIter=ROUNDS, seed=SEED, implicitPrefs=True, userCol="listener", itemCol="track",
                ratingCol="plays").fit(plays)
    own = plays.groupBy("listener").agg(F.collect_list("track").alias("own"))
    new = best_unheard(model.userFactors.withColumnRenamed("id", "listener").join(own, "listener"),
                       model.itemFactors.withColumnRenamed("id", "track"), most)
    best = Window.partitionBy("listener").orderBy(F.col("score").desc(), "track")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(listeners, "listener").join(tracks, "track").select("user_id", "rank", "track_id", "score"))

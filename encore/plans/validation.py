"""Staging validation of feed files and the data-quality checks of the feeds.

A feed file is one feed and one ``load_batch`` (the locations feed is one file). The first job
rejects a file whole when any row breaks a rule, in two stages:

1. rules a file breaks on its own: ``null_key``, ``repeated_key``, ``too_wide`` and, for the
   catalogue, ``bad_date`` (a well-shaped ``yyyy-mm-dd`` release text that is no calendar day);
2. for files passing those, ``missing_parent``: a users file whose home location is not a known
   location, or a sessions file referring to a user, track or location that no accepted file of
   its own or an earlier batch (or the already loaded tables) holds.

Every rule is evaluated as one grouped aggregation per feed; only the per-file summary, whose
size is bounded by the number of files, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.functions.dates import release_kind
from encore.functions.text import is_blank_unicode, trimmed_length
from encore.schemas import (
    CATALOG_FEED, FEEDS, LOCATIONS_FEED, SESSIONS_FEED, USERS_FEED, WAREHOUSE_WIDTHS, TableSpec,
)
from encore.session import empty_frame
from encore.sources.feeds import Feeds

REJECTION_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("load_batch", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("n_rows", T.LongType()),
])

# Reasons in the order a file is examined.
REASONS = ("malformed", "null_key", "repeated_key", "too_wide", "bad_date", "missing_parent")


def _batched(df: DataFrame) -> DataFrame:
    if "load_batch" in df.columns:
        return df
    return df.withColumn("load_batch", F.lit(None).cast("int"))


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def intrinsic_issues(feeds: Feeds) -> DataFrame:
    """Per file and reason, rows breaking the file's own rules: feed, load_batch, reason, n_rows."""
    parts = []
    for name, raw in feeds.by_name().items():
        spec = FEEDS[name]
        key = spec.key[0]
        df = _batched(raw)
        flags = {"null_key": F.col(key).isNull(),
                 "too_wide": _any([trimmed_length(c) > F.lit(w) for c, w in spec.widths.items()])}
        if spec is CATALOG_FEED:
            flags["bad_date"] = release_kind("release_date_y") == F.lit("error")
        counts = df.groupBy("load_batch").agg(
            *[F.count(F.when(cond, F.lit(1))).alias(r) for r, cond in flags.items()])
        per_rule = counts.unpivot("load_batch", list(flags), "reason", "n_rows")
        repeated = (df.filter(F.col(key).isNotNull())
                      .groupBy("load_batch", key).agg(F.count(F.lit(1)).alias("n"))
                      .filter(F.col("n") > 1)
                      .groupBy("load_batch").agg(F.sum("n").alias("n_rows"))
                      .select("load_batch", F.lit("repeated_key").alias("reason"), "n_rows"))
        parts.append(per_rule.unionByName(repeated)
                     .select(F.lit(name).alias("feed"), "load_batch", "reason",
                             F.col("n_rows").cast("long").alias("n_rows"))
                     .filter(F.col("n_rows") > 0))
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Rejections:
    """The rejected files of one delivery, with every reason found."""

    rows: tuple[tuple[str, int | None, str, int], ...]

    def batches(self, feed: str) -> set:
        return {b for f, b, _, _ in self.rows if f == feed}

    def locations_rejected(self) -> bool:
        return any(f == LOCATIONS_FEED.name for f, _, _, _ in self.rows)

    def accept(self, feeds: Feeds) -> Feeds:
        """The feeds restricted to accepted files (a filter on load_batch, pushed to the scan)."""

        def keep(df: DataFrame, feed: str) -> DataFrame:
            bad = sorted(b for b in self.batches(feed) if b is not None)
            return df.filter(~F.col("load_batch").isin(bad)) if bad else df

        locations = feeds.locations
        if self.locations_rejected():
            locations = locations.limit(0)
        return Feeds(keep(feeds.catalog, CATALOG_FEED.name), keep(feeds.users, USERS_FEED.name),
                     keep(feeds.sessions, SESSIONS_FEED.name), locations)

    def with_malformed(self, failed: dict[str, tuple]) -> "Rejections":
        """Add files that could not be parsed: per feed, (load_batch, malformed lines)."""
        return Rejections(tuple((feed, batch, "malformed", lines) for feed, files in failed.items()
                                for batch, lines in files) + self.rows)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), REJECTION_SCHEMA)


#: Beside the normalised tables: the first accepted batch of each user and track.
ARRIVALS = "parent_arrivals"
ARRIVALS_SCHEMA = "kind string, parent string, load_batch int"


def parent_arrivals(accepted: Feeds) -> DataFrame:
    """First accepted batch of each user and track of a delivery."""
    users = accepted.users.select(F.lit("users").alias("kind"), F.col("user_id").alias("parent"), "load_batch")
    tracks = accepted.catalog.select(F.lit("tracks").alias("kind"), F.col("track_id").alias("parent"), "load_batch")
    return users.unionByName(tracks).groupBy("kind", "parent").agg(F.min("load_batch").alias("load_batch"))


def _parents(rows: DataFrame, prior: dict[str, DataFrame], table: str, key: str) -> DataFrame:
    """Earliest batch in which each parent key is available.

    A stored parent counts from the batch that brought it, so a second run over the same files
    decides as the first one did. Without a record of arrivals, stored rows count as batch 0.
    """
    par = rows.select(key, "load_batch")
    if ARRIVALS in prior:
        par = par.unionByName(prior[ARRIVALS].filter(F.col("kind") == table)
                              .select(F.col("parent").alias(key), "load_batch"))
    elif table in prior:
        par = par.unionByName(prior[table].select(key, F.lit(0).alias("load_batch")))
    return par.groupBy(key).agg(F.min("load_batch").alias("_parent_batch"))


def _missing_refs(sessions: DataFrame, col: str, parents: DataFrame) -> DataFrame:
    """Distinct (load_batch, value) references of ``col`` with no parent by their batch.

    Sessions are first reduced to distinct (batch, value) pairs with map-side aggregation, so
    the join sees one row per referenced user, track or location per file, not one per session.
    """
    refs = sessions.filter(F.col(col).isNotNull()).select("load_batch", col).distinct()
    joined = refs.join(parents, col, "left")
    late = F.col("_parent_batch").isNull() | (F.col("_parent_batch") > F.col("load_batch"))
    return joined.filter(late).select("load_batch", col, F.lit(True).alias(f"_miss_{col}"))


def find_rejections(feeds: Feeds, prior: dict[str, DataFrame] | None = None) -> Rejections:
    """Decide which files of ``feeds`` to reject, on top of the already loaded ``prior`` tables.

    ``prior`` maps normalised table names to their current state, and ``ARRIVALS`` to the first
    batches of the stored users and tracks. The files' own rules and the users' home-location check run together; the
    sessions' references are checked once the accepted catalogue and user files are known. Only
    per-file summaries reach the driver.
    """
    from encore.parallel import run_all

    spark = feeds.sessions.sparkSession
    prior = prior or {}
    locations = feeds.locations.select("location_id")
    if "locations" in prior:
        locations = locations.unionByName(prior["locations"].select("location_id"))
    stored_locations = (prior["locations"].select("location_id") if "locations" in prior
                        else empty_frame(spark, "location_id int"))

    orphan_users = (feeds.users.filter(F.col("location").isNotNull())
                    .join(locations.withColumnRenamed("location_id", "location"),
                          "location", "left_anti")
                    .groupBy("load_batch").agg(F.count(F.lit(1)).alias("n_rows")))
    first = run_all({"own": lambda: intrinsic_issues(feeds).collect(),
                     "users": lambda: orphan_users.collect()}, workers=2)
    found = [tuple(r) for r in first["own"]]

    def bad(feed):
        return {b for f, b, _, _ in found if f == feed}

    if bad(LOCATIONS_FEED.name):
        # a rejected location file adds no locations: check the users against stored ones only
        orphan_users = (feeds.users.filter(F.col("location").isNotNull())
                        .join(stored_locations.withColumnRenamed("location_id", "location"),
                              "location", "left_anti")
                        .groupBy("load_batch").agg(F.count(F.lit(1)).alias("n_rows")))
        first["users"] = orphan_users.collect()
        locations = stored_locations
    users_own_bad = bad(USERS_FEED.name)
    for r in first["users"]:
        if r["load_batch"] not in users_own_bad:
            found.append((USERS_FEED.name, r["load_batch"], "missing_parent", int(r["n_rows"])))

    def keep(df, feed):
        rejected = sorted(b for b in bad(feed) if b is not None)
        return df.filter(~F.col("load_batch").isin(rejected)) if rejected else df

    user_par = _parents(keep(feeds.users, USERS_FEED.name), prior, "users", "user_id")
    track_par = _parents(keep(feeds.catalog, CATALOG_FEED.name), prior, "tracks", "track_id")
    loc_par = locations.distinct().withColumn("_parent_batch", F.lit(0))
    sessions_ok = keep(feeds.sessions, SESSIONS_FEED.name)
    missing = {c: _missing_refs(sessions_ok, c, par) for c, par in
               (("user_id", user_par), ("track_id", track_par), ("location_id", loc_par))}
    flagged = (missing["user_id"].select("load_batch")
               .unionByName(missing["track_id"].select("load_batch"))
               .unionByName(missing["location_id"].select("load_batch"))
               .distinct().collect())
    flagged_batches = sorted(r["load_batch"] for r in flagged)
    if flagged_batches:
        rows = sessions_ok.filter(F.col("load_batch").isin(flagged_batches))
        for c, miss in missing.items():
            rows = rows.join(miss, ["load_batch", c], "left")
        any_missing = _any([F.col(f"_miss_{c}").isNotNull() for c in missing])
        counts = rows.filter(any_missing).groupBy("load_batch").agg(
            F.count(F.lit(1)).alias("n_rows")).collect()
        for r in counts:
            found.append((SESSIONS_FEED.name, r["load_batch"], "missing_parent",
                          int(r["n_rows"])))

    order = {r: i for i, r in enumerate(REASONS)}
    feeds_order = {n: i for i, n in enumerate(FEEDS)}
    found.sort(key=lambda t: (feeds_order[t[0]], t[1] if t[1] is not None else -1, order[t[2]]))
    return Rejections(tuple((f, b, r, int(n)) for f, b, r, n in found))


def rejected_files(feeds: Feeds) -> DataFrame:
    """Every feed file the first job rejects whole, one row per file and reason."""
    return find_rejections(feeds).to_df(feeds.sessions.sparkSession)


# ---------------------------------------------------------------------------------------------
# Data-quality checks over all rows of the feeds (accepted or not).
# ---------------------------------------------------------------------------------------------

def check_feed_keys(feeds: Feeds) -> DataFrame:
    """Key values that are null or repeated within one feed file, with their row counts."""
    parts = []
    for name, raw in feeds.by_name().items():
        key = FEEDS[name].key[0]
        df = _batched(raw)
        counts = df.groupBy("load_batch", key).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
            F.lit(name).alias("table_name"), "load_batch",
            F.col(key).cast("string").alias("key_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


# (child feed, child column, parent feed, parent column)
FEED_REFERENCES = (
    ("listener_feed", "location", "country_feed", "location_id"),
    ("session_feed", "user_id", "listener_feed", "user_id"),
    ("session_feed", "track_id", "track_catalog", "track_id"),
    ("session_feed", "location_id", "country_feed", "location_id"),
)


def check_foreign_keys(feeds: Feeds) -> DataFrame:
    """References that no row of the parent feed holds, in any batch; nulls pass."""
    tables = feeds.by_name()
    parts = []
    for child, col, parent, pcol in FEED_REFERENCES:
        refs = (tables[child].filter(F.col(col).isNotNull())
                .groupBy("load_batch", col).agg(F.count(F.lit(1)).alias("n_rows")))
        par = tables[parent].select(F.col(pcol).alias(col)).distinct()
        parts.append(refs.join(par, col, "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), "load_batch",
            F.col(col).cast("string").alias("value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_widths(feeds: Feeds) -> DataFrame:
    """Per table, batch, column and width limit: values longer than the limit and the longest."""
    parts = []
    for name, raw in feeds.by_name().items():
        spec = FEEDS[name]
        limits = [(c, w) for c, w in spec.widths.items()]
        limits += [(c, w) for c, w in WAREHOUSE_WIDTHS.get(name, {}).items()]
        df = _batched(raw)
        rows = df.select("load_batch", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                     trimmed_length(c).alias("chars")) for c, w in limits])).alias("v"))
        parts.append(rows.filter(F.col("v.chars") > F.col("v.width"))
                     .groupBy("load_batch", "v.column_name", "v.width")
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.max("v.chars").alias("max_chars"))
                     .select(F.lit(name).alias("table_name"), "load_batch", "column_name",
                             F.col("width").cast("int"), "n_rows",
                             F.col("max_chars").cast("int")))
    return reduce(DataFrame.unionByName, parts)


def feed_profile(feeds: Feeds) -> DataFrame:
    """Per feed column: rows, nulls, empty and blank text, distinct values and longest text.

    One pass per feed computes every measure of every column with a single aggregation; the
    exact distinct counts share the pass through Spark's expand-based distinct aggregation.
    """
    parts = []
    for name, raw in feeds.by_name().items():
        spec: TableSpec = FEEDS[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c, t in spec.columns:
            text = isinstance(t, T.StringType)
            aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
            if text:
                aggs.append(F.count(F.when(F.col(c) == F.lit(""), F.lit(1))).alias(f"{c}__empty"))
                aggs.append(F.count(F.when(is_blank_unicode(c), F.lit(1))).alias(f"{c}__blank"))
                aggs.append(F.max(F.length(c)).alias(f"{c}__chars"))
        wide = raw.agg(*aggs)
        structs = []
        for c, t in spec.columns:
            text = isinstance(t, T.StringType)
            structs.append(F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").cast("long").alias("n_null"),
                (F.col(f"{c}__empty") if text else F.lit(None)).cast("long").alias("n_empty"),
                (F.col(f"{c}__blank") if text else F.lit(None)).cast("long").alias("n_blank"),
                F.col(f"{c}__distinct").cast("long").alias("n_distinct"),
                (F.col(f"{c}__chars") if text else F.lit(None)).cast("int").alias("max_chars")))
        parts.append(wide.select(F.lit(name).alias("table_name"),
                                 F.col("_rows").cast("long").alias("n_rows"),
                                 F.explode(F.array(*structs)).alias("p"))
                     .select("table_name", "p.column_name", "n_rows", "p.n_null", "p.n_empty",
                             "p.n_blank", "p.n_distinct", "p.max_chars"))
    return reduce(DataFrame.unionByName, parts)

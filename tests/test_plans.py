"""Plans read only what they need: pruned columns and pushed filters reach the Parquet scans."""

import contextlib
import io

from encore.jobs import run_reports
from encore.operators.keyed import new_rows, upsert
from encore.plans.normalise import read_normalised, run_normalise
from encore.plans.validation import find_rejections
from encore.plans.warehouse import read_warehouse, run_warehouse
from encore.schemas import TRACKS
from encore.sources.feeds import Feeds
from encore.sources.store import TableStore


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rejected_files_are_filtered_at_the_scan(spark, smallest):
    feeds = Feeds.from_parquet(spark, smallest)
    rejections = find_rejections(feeds)
    assert rejections.batches("session_feed"), "the smallest feeds hold a rejected session file"
    plan = _plan(rejections.accept(feeds).sessions.select("session_id"))
    assert "PushedFilters" in plan and "load_batch" in plan.split("PushedFilters")[1][:200]


def test_a_missing_table_costs_no_shuffle(spark, smallest, scratch):
    tracks = Feeds.from_parquet(spark, smallest).catalog.select("track_id", "song_title", "popularity", "duration_ms")
    missing = TableStore(spark, scratch).read_or_empty(TRACKS)
    for written in (upsert(missing, tracks, TRACKS.key), missing.unionByName(new_rows(missing, tracks, TRACKS.key))):
        plan = _plan(written)
        assert "Join" not in plan and "Exchange" not in plan


def test_reports_prune_fact_columns(spark, smallest, scratch):
    feeds = Feeds.from_parquet(spark, smallest)
    norm_store = TableStore(spark, f"{scratch}/n")
    wh_store = TableStore(spark, f"{scratch}/w")
    run_normalise(feeds, norm_store)
    run_warehouse(read_normalised(norm_store), wh_store)
    reports = run_reports(read_normalised(norm_store), read_warehouse(wh_store))
    plan = _plan(reports["genre_duration_olap"])
    fact_scans = [block for block in plan.split("Scan parquet")
                  if "fact_listens" in block.split("ReadSchema")[0]]
    assert fact_scans
    for block in fact_scans:
        schema = block.split("ReadSchema:")[1].splitlines()[0]
        assert "track_id" in schema and "listen_duration" in schema
        assert "user_sk" not in schema and "date_key" not in schema
    device_plan = _plan(reports["device_usage_oltp"])
    schema = device_plan.split("ReadSchema:")[1].splitlines()[0]
    assert schema.strip() == "struct<device:string>"


def test_written_reports_keep_their_order(spark, smallest, scratch):
    from encore.jobs import run_report_suite

    feeds = Feeds.from_parquet(spark, smallest)
    norm_store = TableStore(spark, f"{scratch}/n")
    wh_store = TableStore(spark, f"{scratch}/w")
    run_normalise(feeds, norm_store)
    run_warehouse(read_normalised(norm_store), wh_store)
    store = run_report_suite(read_normalised(norm_store), read_warehouse(wh_store),
                             TableStore(spark, f"{scratch}/reports"))
    daily = store.read("daily_listens_oltp").orderBy("row_order").collect()
    keys = [(r["listen_date"], -r["listen_count"]) for r in daily]
    assert keys == sorted(keys)
    assert [r["row_order"] for r in daily] == list(range(1, len(daily) + 1))
    genres = store.read("genre_duration_olap").orderBy("row_order").collect()
    durations = [r["total_duration"] for r in genres]
    assert durations == sorted(durations, key=lambda v: (v is not None, -(v or 0)))

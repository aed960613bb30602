"""Every query that has reference SQL gives the same rows as DuckDB over the same feeds."""

import duckdb
import pytest

from encore import jobs, queries
from encore.plans.oracles import names, reference_sql

FEED_TABLES = ("track_catalog", "listener_feed", "session_feed", "country_feed")


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _sorted(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(smallest):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{smallest}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, duck, smallest, name):
    query = getattr(queries, name, None) or getattr(jobs, name)
    df = query(spark, smallest)
    rel = duck.sql(reference_sql(name))
    assert df.columns == list(rel.columns)
    assert _sorted(df.collect()) == _sorted(rel.fetchall())


def test_reports_keep_their_order(spark, smallest):
    daily = queries.daily_listens_oltp(spark, smallest).collect()
    keys = [(r["listen_date"], -r["listen_count"]) for r in daily]
    assert keys == sorted(keys)
    genres = [r["total_duration"] for r in queries.genre_duration_olap(spark, smallest).collect()]
    assert genres == sorted(genres, key=lambda v: (v is not None, -(v or 0)))

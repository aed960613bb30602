"""Monthly replay against a brute-force replay written in plain Python over the accepted rows."""

import duckdb

from encore import jobs
from encore.plans.oracles import _read

ACCEPTED = ("SELECT * FROM acc_sessions", "SELECT * FROM acc_users", "SELECT * FROM acc_cat",
            "SELECT * FROM loc")


def _accepted(folder):
    con = duckdb.connect()
    for t in ("track_catalog", "listener_feed", "session_feed", "country_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    prelude = _read("normalised_tables")
    return [con.sql(prelude + q).fetchall() for q in ACCEPTED]


def brute_force_replay(folder):
    """Counts per load of the warehouse tables whose rules are easy to replay by hand."""
    sessions, users, catalog, locations = _accepted(folder)
    known_locations = {r[0] for r in locations}
    out = {}
    seen_users, seen_sessions, devices, days, facts = {}, {}, set(), set(), []
    fact_keys = set()
    albums = {}
    for b in range(1, 7):
        for r in users:  # user_id, username, gender, birthdate, location, load_batch
            if r[5] == b and r[0] not in seen_users:
                seen_users[r[0]] = r
        for r in catalog:  # track_id ... album_id at index 2, load_batch at 11
            if r[11] <= b:
                albums[r[0]] = min(albums.get(r[0], r[2]), r[2])
        for r in sessions:  # session_id, user_id, start, device, track_id, duration, loc, batch
            if r[7] == b and r[0] not in seen_sessions:
                seen_sessions[r[0]] = r
        load = list(seen_sessions.values())
        devices |= {r[3] for r in load}
        days |= {r[2].date() for r in load if r[2] is not None}
        added = []
        for r in load:
            if r[1] in seen_users and r[3] is not None and r[6] in known_locations:
                cand = (r[4], r[1], r[2].date(), r[3], r[6], r[5])
                if r[4] is None or r[5] is None or cand not in fact_keys:
                    added.append(cand)
        facts.extend(added)
        fact_keys |= {c for c in added if c[0] is not None and c[5] is not None}
        engagement = {(r[4], r[2].date(), r[6], r[3]) for r in load
                      if r[4] in albums and r[3] is not None and r[6] is not None}
        out[b] = {"dim_device": len(devices), "dim_date": len(days),
                  "dim_user": len(seen_users), "fact_listens": len(facts),
                  "fact_track_engagement": len(engagement),
                  "listening_sessions": len(seen_sessions), "users": len(seen_users)}
    return out


def test_batch_replay_matches_brute_force(spark, smallest):
    got = {}
    for r in jobs.batch_replay(spark, smallest).collect():
        got.setdefault(r["load_batch"], {})[r["table_name"]] = r["row_count"]
    expected = brute_force_replay(smallest)
    for b, counts in expected.items():
        for table, n in counts.items():
            assert got[b][table] == n, (b, table)

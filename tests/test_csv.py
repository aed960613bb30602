from pathlib import Path

from encore.schemas import LOCATIONS_FEED, USERS_FEED
from encore.sources.csv import stage_csv
from helpers import rows


def _write(folder: str, name: str, text: str) -> str:
    path = Path(folder.replace("file:", "")) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_quoting_nulls_and_empty_text(spark, scratch):
    # made-up user rows exercising the quoting rules
    text = ('id,name,g,birth,loc\n'
            'U1,"Doe, ""J""",F,1990-01-02,1\n'
            'U2,"line\nbreak",,,\n'
            'U3,"",M,2000-12-31,2\n'
            'U4, edge ,X,1999-01-01,3\n')
    f1 = _write(scratch, "users-1.csv", text)
    f2 = _write(scratch, "users-2.csv", "id,name,g,birth,loc\nU5,ok,F,1990-01-01,not_a_number\n")
    f3 = _write(scratch, "users-3.csv", "id,name,g,birth,loc\nU6,ok,F\n")
    staged = stage_csv(spark, {1: f1, 2: f2, 3: f3}, USERS_FEED, f"{scratch}/staging")
    assert sorted(b for b, _ in staged.failed) == [2, 3]
    got = rows(staged.rows, "user_id", "username", "gender", "location", "load_batch")
    assert got == [("U1", 'Doe, "J"', "F", 1, 1), ("U2", "line\nbreak", None, None, 1),
                   ("U3", "", "M", 2, 1), ("U4", " edge ", "X", 3, 1)]


def test_single_file_without_batches(spark, scratch):
    f = _write(scratch, "locations.csv", "location_id,country\n1,Testland  \n2,\n")
    staged = stage_csv(spark, {None: f}, LOCATIONS_FEED, f"{scratch}/staging")
    assert staged.failed == ()
    assert rows(staged.rows) == [(1, "Testland  "), (2, None)]


def test_csv_feeds_load_into_the_normalised_tables(spark, scratch):
    from encore.plans.normalise import normalise
    from encore.sources.feeds import Feeds

    # made-up feed files: one catalogue row, one user, two sessions (one file is malformed)
    files = {
        "track_catalog": {1: _write(scratch, "cat-1.csv",
                                    "h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11\n"
                                    'T1,"Song, live",AL1,x,50,1000,Album,AR1,1999,Band,"rock, pop"\n')},
        "listener_feed": {1: _write(scratch, "users-1.csv", "a,b,c,d,e\nU1,name,F,1990-01-01,1\n")},
        "session_feed": {1: _write(scratch, "s-1.csv",
                                   "a,b,c,d,e,f,g\n1,U1,2024-01-05 10:00:00,mobile,T1,30,1\n"),
                         2: _write(scratch, "s-2.csv",
                                   "a,b,c,d,e,f,g\n2,U1,not a time,mobile,T1,30,1\n")},
        "country_feed": {None: _write(scratch, "loc.csv", "a,b\n1,Testland\n")},
    }
    feeds, failed = Feeds.from_csv(spark, files, f"{scratch}/staging")
    assert failed["session_feed"] == ((2, 1),)
    tables = normalise(feeds).tables
    assert rows(tables["artist_genres"]) == [("AR1", "pop"), ("AR1", "rock")]
    assert rows(tables["listening_sessions"], "session_id", "device") == [("1", "mobile")]
    assert rows(tables["tracks"], "track_id", "song_title") == [("T1", "Song, live")]

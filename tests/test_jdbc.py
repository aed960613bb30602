"""The database-free parts of the JDBC source: settings, view replacement and descriptions."""

from encore.sources.jdbc import RemoteDatabase, catalog_name, describe_tables, expose_tables, register_catalog


def test_credentials_come_from_the_caller():
    # made-up connection settings for the test
    db = RemoteDatabase("jdbc:postgresql://db.example/test", user="reader", password="pw",
                        driver="org.postgresql.Driver")
    props = db.properties()
    assert props["user"] == "reader" and props["password"] == "pw"
    assert props["preferTimestampNTZ"] == "true"


def test_import_replaces_earlier_views(spark):
    a = spark.createDataFrame([("1", 2)], "session_id string, listen_duration int")
    b = spark.createDataFrame([(1, "x")], "location_id int, country string")
    first = expose_tables(spark, {"remote_a": a, "remote_gone": b})
    second = expose_tables(spark, {"remote_a": a, "remote_b": b}, previous=first)
    assert second == ["remote_a", "remote_b"]
    assert not spark.catalog.tableExists("remote_gone")
    desc = [tuple(r) for r in describe_tables(spark, second).collect()]
    assert desc == [("remote_a", "session_id", 1, "string"),
                    ("remote_a", "listen_duration", 2, "int"),
                    ("remote_b", "location_id", 1, "int"), ("remote_b", "country", 2, "string")]


def test_each_database_has_its_own_catalog(spark):
    # made-up addresses for the test
    first, second = (RemoteDatabase(f"jdbc:postgresql://db.example/{n}") for n in ("a", "b"))
    names = [register_catalog(spark, db) for db in (first, second)]
    assert names == [catalog_name(first), catalog_name(second)] and names[0] != names[1]
    assert [spark.conf.get(f"spark.sql.catalog.{n}.url") for n in names] == [first.url, second.url]

import base64
import hashlib
import struct

from encore.llm.archives import DICTIONARY_MAGIC, read_archive, read_archives, write_archives


def plain(rows):
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    out = []
    for i, _, html in rows:
        data, least = (html or "").encode(), first.get(html or "")
        revisit = least is not None and least != i
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", least if revisit else None))
    return sorted(out, key=str)


def found(archives):
    return sorted((tuple(r) for r in read_archives(archives).drop("url").collect()), key=str)


def test_round_trip_of_the_given_pages(spark, smallest, scratch):
    pages = spark.read.parquet(f"{smallest}/pages.parquet")
    archives = write_archives(pages, scratch)
    rows = [tuple(r) for r in pages.select("page_id", "url", "html").collect()]
    assert found(archives) == plain(rows)
    html = {r[0]: r[2] for r in rows}
    for archive in archives.collect():
        with open(archive.archive.removeprefix("file:"), "rb") as f:
            assert struct.unpack("<I", f.read(4))[0] == DICTIONARY_MAGIC
        for headers, body in read_archive(archive.archive):
            if headers["WARC-Type"] == "response":
                page = int(headers["WARC-Record-ID"][len("<urn:page:"):-1])
                assert body.split(b"\r\n\r\n", 1)[1].decode() == html[page]


def test_an_archive_of_one_record_has_a_dictionary(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "<p>a")], "page_id long, url string, html string")
    archives = write_archives(pages, scratch)
    (archive,) = archives.collect()
    with open(archive.archive.removeprefix("file:"), "rb") as f:
        assert struct.unpack("<I", f.read(4))[0] == DICTIONARY_MAGIC
    assert found(archives) == plain([(1, "http://a", "<p>a")])


def test_odd_rows(spark, scratch):
    rows = [(3, "http://a", "<p>a"), (1, None, "<p>a"), (2, "http://b c\r\nX: 1", None), (4, "", ""), (5, "http://c", "é" * 100_000),
            (None, "http://d", "<p>a"), (None, None, "alone"), (1, "http://a", "<p>a"), (6, "http://e", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert found(write_archives(pages, scratch)) == plain(rows)
    assert found(write_archives(pages.limit(0), scratch + "-empty")) == []
    large_only = read_archives(write_archives(pages, scratch + "-large", least_revisit_bytes=100))
    assert {r.record_type for r in large_only.collect()} == {"response"}

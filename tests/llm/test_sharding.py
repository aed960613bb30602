from collections import defaultdict

from encore.llm.sharding import assign_shards
from samples import text


def check(rows, limit):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        assert len(r.shard) == r.depth
    for shard, own in by_shard.items():
        size = sum(r.n_bytes for r in own)
        assert {r.shard_bytes for r in own} == {size}
        assert size <= limit or len(own) == 1
        assert not any(other != shard and other.startswith(shard) for other in by_shard)
        if shard:  # the bucket that it was split from was too large
            above = [r for other, more in by_shard.items() if other.startswith(shard[:-1]) for r in more]
            assert sum(r.n_bytes for r in above) > limit
    return by_shard


def test_only_oversized_buckets_split(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    rows = assign_shards(docs, shard_bytes=20_000).collect()
    assert len(rows) == docs.count() and len(check(rows, 20_000)) > 10
    assert len(check(assign_shards(docs, shard_bytes=1 << 30).collect(), 1 << 30)) == 1


def test_odd_rows(documents):
    rows = [(5, text(100, 1))] * 200 + [(1, None), (2, ""), (None, "a"), (3, text(5000, 2)), (4, "é")]
    got = assign_shards(documents(rows), shard_bytes=2000).collect()
    assert len(got) == len(rows)
    check(got, 2000)
    assert assign_shards(documents(rows).limit(0)).count() == 0

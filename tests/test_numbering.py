"""Numbers in a stated order: what they cost."""

from pyspark.sql import functions as F

from encore.operators.surrogate import ordered_ids


def test_numbered_rows_are_not_shuffled_again(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.lit("text").alias("t"))
    numbered = ordered_ids(rows, [F.col("v").desc()], "n", start=5)
    assert sorted(map(tuple, numbered.select("n", "v").collect())) == [(i + 6, 999 - i) for i in range(1000)]
    shuffles = [line for line in numbered._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line]
    assert len(shuffles) == 1 and "_bucket" in shuffles[0]  # over one row per partition, not over the rows

"""Tree of the shared beginnings of conversations.

Each different sequence of first turns is a node. Turns become ids, and each conversation becomes
rows of a fixed number of positional id columns; SQL ROLLUP over these columns then aggregates
the nodes of all depths at once. A longer conversation continues in further rows, which are
grouped under the key of the node where the row before ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from encore.llm.tables import materialise
from encore.operators.running import with_earlier_totals

#: Positional turn columns of a row.
BLOCK_TURNS = 8
#: Turns, rows or conversation ids that are aggregated together before the parts of a long
#: conversation or of a large group of equal conversations meet.
PART = 4096
COLUMNS = [f"t{i}" for i in range(1, BLOCK_TURNS + 1)]

NODES = f"""
    SELECT key_a, key_b, chars_before, block, {', '.join(COLUMNS)},
           {BLOCK_TURNS} - bit_count(grouping_id()) AS level,
           count(*) AS n_convs, min(conv_id) AS conv_id, sum(shared) AS shared, sum(leaf) AS n_leaves
    FROM {{blocks}}
    GROUP BY key_a, key_b, chars_before, block, ROLLUP ({', '.join(COLUMNS)})
"""


def _steps(position: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a position adds to the key of a node: 128 bits, combined by exclusive or."""
    return tuple(F.when(turn.isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), position, turn))
                 for seed in (1, 2))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation as rows of positional turn columns, with the key of the node before them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = materialise(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1 << 62)).alias("part"),
        F.lit(1).alias("turns"),
        F.struct(F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("hash"),
                 F.length(text).cast("long").alias("chars")).alias("id")), "turns")
    placed = (with_earlier_totals(ids, ["conv_id"], "part", [F.col("turn").asc_nulls_first(), F.col("id")],
                                  {"turns": "sum"})
              .select("conv_id", F.col("turns_before").alias("at"), "id")
              .unionByName(conversations.where("conv_id IS NOT NULL").select(
                  "conv_id", F.lit(0).cast("long").alias("at"), F.lit(None).cast(ids.schema["id"].dataType).alias("id"))))
    step_a, step_b = _steps(F.col("at"), F.col("id"))
    blocks = (placed.groupBy("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("at", "id")))).alias("row"),
                   F.bit_xor(step_a).alias("key_a"), F.bit_xor(step_b).alias("key_b"),
                   F.coalesce(F.sum("id.chars"), F.lit(0)).alias("chars"))
              .withColumn("part", F.floor(F.col("block") / PART)))
    blocks = with_earlier_totals(materialise(blocks, "rows"), ["conv_id"], "part", [F.col("block")],
                                 {"chars": "sum", "key_a": "bit_xor", "key_b": "bit_xor"})
    return materialise(blocks.select(
        "conv_id", "block", F.col("key_a_before").alias("key_a"), F.col("key_b_before").alias("key_b"),
        F.col("key_a_before").bitwiseXOR(F.col("key_a")).alias("end_a"),
        F.col("key_b_before").bitwiseXOR(F.col("key_b")).alias("end_b"), "chars_before", "chars",
        *[F.get("row", F.lit(i))["id"].alias(c) for i, c in enumerate(COLUMNS)]), "blocks")


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes with their own and their parents' keys, and the characters before their last turn."""
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in COLUMNS)
    found = (blocks.sparkSession.sql(NODES, blocks=blocks)
             .where((F.col("level") == filled) & ((F.col("level") > 0) | (F.col("block") == 0)))
             .withColumn("depth", F.col("block") * BLOCK_TURNS + F.col("level"))
             .withColumn("last", F.coalesce(*reversed([F.col(c) for c in COLUMNS]))))
    keys = [F.col("key_a"), F.col("key_b")]
    for i, c in enumerate(COLUMNS):
        keys = [k.bitwiseXOR(s) for k, s in zip(keys, _steps(F.col("block") * BLOCK_TURNS + i, F.col(c)))]
    above = [k.bitwiseXOR(s) for k, s in zip(keys, _steps(F.col("depth") - 1, F.col("last")))]
    chars = sum(F.coalesce(F.col(c)["chars"], F.lit(0)) for c in COLUMNS) - F.coalesce("last.chars", F.lit(0))
    has_parent = F.col("depth") > 0
    return found.select(
        keys[0].alias("key_a"), keys[1].alias("key_b"), F.when(has_parent, above[0]).alias("above_a"),
        F.when(has_parent, above[1]).alias("above_b"), "depth", "conv_id", "n_convs",
        (F.col("chars_before") + chars).alias("chars_before"), "shared", "n_leaves")


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined id lists, which arrive in order and are never held together."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("end_a", "end_b", "ids"))):
            if (a, b) == key:
                digest.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key_a", "key_b", "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())],
                                         ["key_a", "key_b", "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of shared beginnings.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns don't
    matter. A conversation's turns go by ``turn``, null first, and equal ones in a fixed order of
    their content. A null role or text counts as empty; repeated rows are turns of their own; rows
    without ``conv_id`` are ignored. ``conversations`` may name further conversations by
    ``conv_id``, without turns: they belong to the root. No conversation at all gives no rows.

    Columns: ``conv_id``, the least id of the conversations that begin with the node's turns (its
    members), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (code points that members repeat of each other from the
    node's last turn on) and ``ends_sha256`` (of the ids of members that end here, ascending and
    joined by commas).

    A node belongs to its least member. So a conversation shares its first turns, those in nodes of
    a smaller id, and owns the rest; subtree totals are then plain sums over a node's members.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         "role", "text")
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select(F.col("conv_id").cast("long")))
    blocks = _blocks(turns, every.distinct())

    # who owns which nodes
    nodes = materialise(_nodes(blocks.withColumns({"shared": F.lit(0), "leaf": F.lit(0)})), "nodes")
    children = materialise(nodes.where("depth > 0").groupBy(F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b"))
                           .agg(F.count("*").alias("n_children")), "children")
    tops = (nodes.groupBy("conv_id").agg(
        F.min_by(F.struct("depth", "chars_before", "above_a", "above_b"), "depth").alias("top"))
        .select("conv_id", "top.*"))
    above = nodes.select(F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    owners = materialise(tops.join(above, ["above_a", "above_b"], "left").select(
        "conv_id", F.col("depth").alias("first_depth"), F.col("chars_before").alias("own_shared"), "parent_conv_id"), "owners")
    leaves = nodes.join(children, ["key_a", "key_b"], "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    members = materialise(
        blocks.groupBy("conv_id").agg(F.sum("chars").alias("chars"),
                                      F.max_by(F.struct("end_a", "end_b"), "block").alias("end"))
        .join(owners, "conv_id", "left").join(leaves, "conv_id", "left")
        .select("conv_id", "end.*", F.coalesce("own_shared", "chars").alias("shared"),
                F.coalesce("leaf", F.lit(0)).alias("leaf")), "members")

    ends = (members.groupBy("end_a", "end_b", F.floor(F.col("conv_id") / PART).alias("part"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "part")
            .mapInArrow(_hash_ends, "key_a long, key_b long, ends_sha256 string"))
    totals = _nodes(blocks.join(members.select("conv_id", "shared", "leaf"), "conv_id"))
    return (totals.join(children, ["key_a", "key_b"], "left").join(ends, ["key_a", "key_b"], "left")
            .join(owners, "conv_id")
            .select("conv_id", "depth",
                    F.when(F.col("depth") > F.col("first_depth"), F.col("conv_id"))
                    .otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("chars_before"))
                    .alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

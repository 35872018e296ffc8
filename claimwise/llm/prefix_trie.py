"""The trie of conversation beginnings, built from whole sequences: what a prompt cache could share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.groups import saved
from claimwise.operators.windows import row_numbers

#: Conversations of a block of so many ids begin with turns of the block's first one, at most MOST_HEAD of them.
BLOCK, MOST_HEAD = 100, 5
#: Turns of a conversation that one task orders, and bits of an id that list blocks leave out (4,096 ids a block).
PART, LIST_BITS = 1024, 12
NODE = ["depth", "x", "y"]


def _cumulated(rows: DataFrame, total: Callable[[str], Column], add: Callable[[Column, Column], Column],
               columns: list[str], backwards: bool = False) -> DataFrame:
    """``rows`` (conv_id, part, depth) with each of ``columns`` totalled from the conversation's first turn on.

    With ``backwards``, from its last one.  Parts are totalled apart and
    then carry on from each other, so a very long conversation spreads over
    many tasks.
    """
    order = (lambda c: F.col(c).desc()) if backwards else F.col
    inner = Window.partitionBy("conv_id", "part").orderBy(order("depth")).rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("conv_id").orderBy(order("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[total(c).alias(c) for c in columns])
    parts = parts.select("conv_id", "part", *[F.coalesce(total(c).over(outer), F.lit(0)).alias(f"__{c}") for c in columns])
    return rows.join(parts, ["conv_id", "part"]).withColumns(
        {c: add(total(c).over(inner), F.col(f"__{c}")) for c in columns}).drop(*[f"__{c}" for c in columns])


def _by_part(conversations: DataFrame, turns: str) -> DataFrame:
    """One row for each part that a conversation's turns can lie in; a replaced start can shift them by MOST_HEAD."""
    last = F.expr(f"int(({turns} + {MOST_HEAD}) div {PART})")
    return conversations.withColumn("part", F.explode(F.sequence(F.lit(0), last)))


def rebuilt_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All conversations (conv_id), and their rebuilt turns: conv_id, part, depth (from 1), a, b, size.

    ``conversations`` has conv_id, turn, role and text.  Turns are ordered by
    turn (null first), then role and text.  A conversation's first h turns,
    h from 0 to 5 by a hash of its id, are replaced by those of the first
    conversation of its hundred, as if both had been started from one prompt;
    if that has fewer, or doesn't exist, only these, or none, stand there.
    ``a`` and ``b`` are hashes of role and text, ``size`` is the text's
    number of characters.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit("turn"), "role", "text"),
                               "size": F.length("text").cast("long")})
    turns = saved(row_numbers(turns, ["conv_id"], ["turn", "role", "text"], ["conv_id", "a", "b", "size"]), "numbered-turns")
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_HEAD + 1)
    convs = turns.filter("row_no = 1").select("conv_id", F.col("group_rows").alias("own"), head.alias("head"),
                                              (F.col("conv_id") - F.col("conv_id") % BLOCK).alias("host"))
    hosts = convs.filter("conv_id = host").select("host", F.col("own").alias("there"))
    convs = saved(convs.join(hosts, "host", "left").withColumn(
        "taken", F.least("head", F.coalesce("there", F.lit(0)))), "rebuilt-conversations")
    columns = ["conv_id", "part", "depth", "a", "b", "size"]
    rest = turns.withColumn("part", F.expr(f"int(row_no div {PART})")).join(
        _by_part(convs.select("conv_id", "own", "head", "taken"), "own"), ["conv_id", "part"])
    rest = rest.filter("row_no > head").withColumn("depth", F.expr("row_no - head + taken"))
    first = turns.filter(f"row_no <= {MOST_HEAD}").select(F.col("conv_id").alias("host"), F.col("row_no").alias("depth"), "a", "b", "size")
    first = convs.select("conv_id", "host", "taken").join(first, "host").filter("depth <= taken").withColumn("part", F.lit(0))
    return convs.select("conv_id"), rest.select(*columns).unionByName(first.select(*columns))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of rebuilt conversations, and the conversations that end at each node.

    A node is a different sequence of first turns, from the root without
    turns on; its members are the conversations that begin with it.  Returns
    nodes: depth, x, y (these three are its key), conv_id (smallest member),
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (characters
    that members repeat, over the node and all below it); and ends: depth, x,
    y, block, conv_ids, the sorted ids in blocks of at most 4,096.

    Equal conversations are one sequence with a weight, so a conversation
    that stands a million times costs as much as one.  Sequences that begin
    another one are found by an anti-join; the others are the leaves.  Each
    beginning of a sequence is one row, and nodes are sums over these rows.
    Repeated rows are turns of their own; rows without conv_id count nowhere,
    and an empty table gives no node.
    """
    convs, turns = rebuilt_turns(conversations)
    turns = saved(turns.withColumns({"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")}).drop("a", "b"),
                  "rebuilt-turns")
    # The exclusive or of its turns' hashes, each made with the turn's depth, stands for a sequence.
    whole = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    whole = saved(convs.join(whole, "conv_id", "left").fillna(0), "whole-sequences")
    ends = whole.groupBy(*NODE, F.shiftright("conv_id", LIST_BITS).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    sequences = saved(whole.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")),
                      "different-sequences")

    length = sequences.select("conv_id", F.col("depth").alias("turns"))
    steps = turns.join(_by_part(length, "turns"), ["conv_id", "part"]).withColumns({"own_x": F.col("x"), "own_y": F.col("y")})
    steps = _cumulated(steps, F.bit_xor, lambda a, b: a.bitwiseXOR(b), ["x", "y"])
    steps = steps.withColumns({"up_x": F.col("x").bitwiseXOR(F.col("own_x")), "up_y": F.col("y").bitwiseXOR(F.col("own_y"))})
    root = length.select("conv_id", F.lit(0).alias("part"), F.lit(0).alias("depth"), F.lit(0).alias("size"), "turns",
                         *[F.lit(0).alias(c) for c in ("x", "y", "up_x", "up_y")])
    steps = saved(steps.drop("own_x", "own_y").unionByName(root), "sequence-beginnings")

    inside = steps.filter("depth < turns").select(*NODE).distinct()
    leaves = sequences.join(inside, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # A node belongs to its smallest member, which owns all nodes from some depth on: there their texts count once.
    owned = steps.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id")).groupBy("conv_id").agg(F.min("depth").alias("owns"))
    known = sequences.select("conv_id", "weight", F.col("depth").alias("turns")).join(leaves, "conv_id", "left").join(
        owned, "conv_id", "left")
    steps = steps.drop("turns").join(_by_part(known, "turns"), ["conv_id", "part"]).withColumn(
        "saved", F.expr("size * (weight - if(depth >= owns, 1, 0))"))
    steps = _cumulated(steps, F.sum, lambda a, b: a + b, ["saved"], backwards=True)
    nodes = saved(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.first("up_x").alias("up_x"), F.first("up_y").alias("up_y")), "trie-nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")]
    children = nodes.filter("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    # Adaptive execution splits the children of a parent that has very many.
    nodes = nodes.join(children, NODE, "left").join(parents, ["depth", "up_x", "up_y"], "left")
    return nodes.select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long")
                        .alias("n_children"), "n_leaves", "saved_tokens"), ends


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the comma-joined ids that end at each node: depth, x, y, ends_sha256.

    The blocks of a list are hashed one after another as they stream by, so
    a list of any length needs no more memory than a block.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False):
                if key == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    text = F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids")
    lists = ends.select(*NODE, "block", text).repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return lists.select(*NODE, "ids").mapInPandas(digests, "depth long, x long, y long, ends_sha256 string")

"""Links inside buckets of likely copies, and the components that links form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.sources.writers import job_folder, write_table

#: A bucket has one leader in the first round, and in each later one so many times more.
GROWTH = 1000
#: Spark removes the shuffle files of a query as it ends; what ``saved`` returns is read from its own files.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that go to a Python worker at once.  A worker keeps the memory that the largest batch of whole texts took.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SETTINGS = {CLEANUP: "true", BATCH_ROWS: "2000"}


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in SETTINGS}
    for key, value in SETTINGS.items():
        conf.set(key, value)
    try:
        return write_table(df, job_folder(df.sparkSession, name))
    finally:
        for key, value in before.items():
            conf.set(key, value)


def linked_components(items: DataFrame, contents: Callable[[DataFrame], DataFrame],
                      alike: Callable[[Column, Column], Column],
                      possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(id, component) of the items that links connect, without comparing all pairs of a bucket.

    ``items`` has a unique ``id`` and an array ``keys`` of hashes; items with
    an equal key share a bucket.  ``contents`` returns (id, content) for a
    table of ids, and ``alike`` tells from two contents whether they are a
    link.  ``possible`` tells from the column ``about`` of two items, a few
    numbers, whether they can be one; other pairs count as compared.  In each
    round, the next few items of every bucket lead it and are compared with
    all that come after them, but for those that links connect to them
    already.  Buckets whose remaining items are all connected are done.  So
    two items of a bucket end up either connected or compared, and a group of
    copies costs a few comparisons a member.  All buckets take their leaders
    in the same order, so that most buckets of a group share a few leaders
    and repeat the same comparisons, made once.
    """
    # Dealt by bucket once: the count and the join both read this shuffle.
    each = items.select("id", F.explode("keys").alias("bucket")).repartition("bucket")
    shared = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # The few shared buckets are looked up in a hash table; sorting all items for the join would cost more than it.
    rest = saved(each.join(shared.hint("shuffle_hash"), "bucket"), "shared-buckets")
    # Items with most neighbours lead first: the text that a group's members were made from is near to all of them.
    place = rest.groupBy("id").agg(F.struct(-F.sum("n"), F.xxhash64("id"), F.col("id")).alias("place"))
    if possible:
        place = place.join(items.select("id", "about"), "id")
    else:
        place = place.withColumn("about", F.lit(0))
    rest = saved(rest.drop("n").join(place, "id"), "placed-buckets")
    # Made from ``items``: an empty list would start Python processes, which keep memory for a while.
    member = items.select("id", F.col("id").alias("component")).limit(0)
    turn = 0
    while True:
        known = rest.join(member, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        known = saved(known.join(mixed.filter("low < high").select("bucket"), "bucket"), "open-buckets")
        if known.isEmpty():
            return member
        order = Window.partitionBy("bucket").orderBy("place")
        lead = known.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= GROWTH**turn)
        lead = saved(lead.select("bucket", F.col("place").alias("first"), F.col("id").alias("b"),
                                 F.col("component").alias("to"), F.col("about").alias("other")), "bucket-leaders")
        pairs = known.join(lead, "bucket").filter("place > first and component <> to")
        if possible:
            pairs = pairs.filter(possible(F.col("about"), F.col("other")))
        pairs = saved(pairs.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct(), "bucket-pairs")
        if not pairs.isEmpty():
            ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            texts = saved(contents(ids), "compared-contents")
            sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("content").alias("x")), "a").join(
                texts.select(F.col("id").alias("b"), F.col("content").alias("y")), "b")
            found = saved(sides.filter(alike(F.col("x"), F.col("y"))).select("a", "b"), "bucket-links")
            if not found.isEmpty():
                member = components(member.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found))
        last = lead.groupBy("bucket").agg(F.max("first").alias("last"))
        rest = known.join(last, "bucket").filter("place > last").select("bucket", "id", "place", "about")
        turn += 1


def components(links: DataFrame) -> DataFrame:
    """Distributed union-find: (id, component) for every id in ``links`` (a, b); component is its smallest id.

    Repeats two steps until no link changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one is.
    The links of a component shrink to a star around its smallest id in a
    number of rounds that grows with the logarithm of its size.  Each round
    is written to the shared folder, so no lineage builds up.
    """
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()

    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least).distinct(), "components")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()

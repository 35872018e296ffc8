"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.groups import saved

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: A document or slot is ranked within a bucket of its source first, so that no source is one group.
BUCKETS = 1024
#: Words in a block, and slots that a small corpus has at least.
BLOCK_WORDS, LEAST_SLOTS = 1024, 65_536
MOST_TIMES = 3


def running_start(df: DataFrame, group: str, order: list[Column], amount: Column, spread: Column) -> DataFrame:
    """``df`` with ``start``: the sum of ``amount`` over the rows of ``group`` that come before.

    Rows are ordered by ``spread`` (0 to BUCKETS - 1), then by ``order``.  Each
    (group, bucket) is summed by itself and shifted by the buckets before it,
    so a group that holds a third of all rows spreads over many tasks.
    """
    df = df.withColumns({"__b": spread.cast("int"), "__n": amount.cast("long")})
    sums = df.groupBy(group, "__b").agg(F.sum("__n").alias("__s"))
    before = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("__s", F.coalesce(F.sum("__s").over(before), F.lit(0)))
    sums = sums.select(F.col(group).alias("__g"), F.col("__b").alias("__c"), "__s")
    inner = Window.partitionBy(group, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn("__r", F.coalesce(F.sum("__n").over(inner), F.lit(0)))
    out = out.join(sums, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__b") == F.col("__c")))
    return out.withColumn("start", F.col("__r") + F.col("__s")).drop("__b", "__n", "__g", "__c", "__s", "__r")


def targets(sizes: dict) -> dict:
    """Words that each source shall give, for the number that it has.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and
    share the sum of all sizes.  None gives more than 3 times what it has;
    what is over is shared by weight among the others, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    open_, left, out = set(order), float(sum(sizes.values())), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > MOST_TIMES * sizes[s]}
        for s in full or open_:
            out[s] = float(MOST_TIMES * sizes[s]) if full else share * weight[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def mixed_pieces(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and the pieces of them that the mix takes.

    ``docs`` has doc_id, text and source.  The first table has doc_id,
    source, size (words), source_size and target.  The second has slot (the
    place in the mix), turn (0 for the first time), doc_id, first_word and words.

    Slot j of the mix takes the fractional part of j times the golden ratio,
    which runs evenly through [0, 1), and the source whose part of the
    cumulated targets holds it.  Documents of a source are laid end to end in
    an order given by a hash, over again if the target is more than they
    have, and cut into as many blocks of equal words as the source has slots,
    so that these blocks together are its target.  The n-th slot of a source
    gives its n-th block.  Null texts have no words and give nothing; a
    repeated doc_id counts once.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                        .alias("size")).dropDuplicates(["doc_id"])
    sized = saved(sized, "document-sizes")
    # One row per source; the list of sources is small reference data.
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    target, all_words = targets(totals), sum(totals.values())
    block = max(1, min(BLOCK_WORDS, all_words // LEAST_SLOTS))
    slots = round(all_words / block)
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    parts, low = [], 0.0
    for s in order:
        high = low + target[s] / max(all_words, 1)
        parts.append((s, low, high))
        low = high
    parts = F.broadcast(spark.createDataFrame(parts, "of string, low double, high double"))
    u = (F.col("slot") * F.lit(GOLDEN)) % 1.0
    given = spark.range(slots).withColumnRenamed("id", "slot").join(parts, (u >= F.col("low")) & (u < F.col("high")))
    given = running_start(given.select("slot", "of"), "of", [F.col("slot")], F.lit(1),
                          F.floor(F.col("slot") * BUCKETS / max(slots, 1)))
    given = saved(given.select("slot", "of", F.col("start").alias("block")), "mix-schedule")
    count = {r[0]: r[1] for r in given.groupBy("of").agg(F.count(F.lit(1))).collect()}
    # A source too small for the schedule gets one slot behind it.
    late = [s for s in order if round(target[s]) and s not in count]
    given = given.unionByName(spark.createDataFrame([(slots + i, s, 0) for i, s in enumerate(late)],
                                                    "slot long, of string, block long"))
    plan = [(s, totals[s], target[s], round(target[s]), *divmod(round(target[s]), count.get(s, 1))) for s in order]
    plan = F.broadcast(spark.createDataFrame(plan, "source string, source_size long, target double, wanted long, "
                                                   "length long, longer long"))
    about = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    key = F.xxhash64("doc_id")
    laid = running_start(about.filter("size > 0"), "source", [key, F.col("doc_id")], F.col("size"),
                         F.pmod(F.shiftright(key, 40), F.lit(BUCKETS)))
    # The text of a source runs on from its start until the source has given what it shall, at most three times over.
    laid = laid.filter("start < wanted").withColumn(
        "turn", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(wanted - 1 - start) div source_size"))))
    laid = laid.withColumn("start", F.expr("start + turn * source_size")).withColumn("end", F.expr("least(start + size, wanted)"))
    # The first `longer` blocks of a source have length + 1 words, the others length.
    holds = ("if({0} < longer * (length + 1), {0} div (length + 1), "
             "longer + ({0} - longer * (length + 1)) div greatest(length, 1))")
    begin = "({0} * length + least({0}, longer))"
    cut = laid.withColumn("block", F.explode(F.sequence(F.expr(holds.format("start")), F.expr(holds.format("(end - 1)")))))
    cut = cut.withColumns({"first": F.greatest("start", F.expr(begin.format("block"))),
                           "stop": F.least("end", F.expr(begin.format("(block + 1)")))})
    pieces = cut.join(given, F.col("source").eqNullSafe(F.col("of")) & (cut["block"] == given["block"])).select(
        "slot", "turn", "doc_id", F.expr("first - start").alias("first_word"), F.expr("stop - first").alias("words"))
    return about.select("doc_id", "source", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents of the mix: one row for each time that a document is taken, with the columns of ``docs``.

    A document taken only in part, which the end of the schedule can cut,
    holds just those words, joined by single blanks.
    """
    taken = pieces.groupBy("doc_id", "turn").agg(F.min("first_word").alias("__first"), F.sum("words").alias("__words"))
    taken = taken.withColumnRenamed("doc_id", "__id").drop("turn")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("__first").cast("int") + 1,
                                F.col("__words").cast("int")), " ")
    whole = F.regexp_count("text", F.lit(WORD)) == F.col("__words")
    return docs.join(taken, F.col("doc_id") == F.col("__id")).withColumn(
        "text", F.when(whole, F.col("text")).otherwise(part)).select(*docs.columns)

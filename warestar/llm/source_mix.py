"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled line and cut into blocks of equal
word counts.  The schedule maps the points of a golden-ratio sequence through
the cumulative targets, so at any moment every source has had its share to
within a few blocks.  A source's slots are ranked and take its blocks in order,
starting over when all are used.  Documents, slots and blocks are small rows
throughout; ranks and positions are summed per slice, so no source, however
large, is gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warestar.llm.stored import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: The golden ratio's fraction of 2**31, made odd: its multiples visit every point.
GOLDEN, POINTS = 1327217885, 1 << 31
CELLS = 1024
SLICE_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Targets in words for sources with ``size`` and a positive ``weight``.

    ``share`` times all words are divided by weight; no source gets more than
    ``most_repeats`` times its size, and what is above goes to the others by
    weight.  In order of size per weight, the sources at their limit come first;
    the level of the others is the largest of "what is left over by the sources
    before, per remaining weight".
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.col("size") * F.lit(float(most_repeats))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("size").over(Window.partitionBy()) * F.lit(float(share)) - before) / left
    return (sizes.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
            .withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level"))


def _running_total(rows: DataFrame, value: str, group: str, part: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before, per ``group``, in two steps:
    within parts, and over the parts' totals."""
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    over = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, part).agg(F.sum(value).alias("total"))
               .select(group, part, F.coalesce(F.sum("total").over(over), F.lit(0)).alias("offset")))
    return (rows.withColumn("within", F.sum(value).over(within) - F.col(value)).join(offsets, [group, part])
            .withColumn(name, F.col("offset") + F.col("within")).drop("offset", "within"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: float = 2.0,
                block_words: int = 2048, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Schedule the words of ``docs`` so that sources appear by target weight.

    ``weights`` has ``source`` and a positive ``weight`` for every source, NULL
    included.  Returns three tables: documents (``doc_id``, ``source``,
    ``size`` in words), sources (``source``, ``size``, ``target``) and the mix:
    ``slot`` (the order of training), ``doc_id``, ``epoch``, and the word range
    ``first_word`` to ``end_word`` of the document that the slot takes.  The
    last slot of a source is cut where its target is reached.  Documents without
    words are in no slot.  The same input gives the same mix.  Rows with the same
    id are documents of their own, told apart by ``copy`` (0, 1, ...) in the
    tables of documents and of the mix.
    """
    work = Workspace(spark, "source-mix")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size")) - 1
    sized = work.store(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")).withColumn("copy", copy))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    targets = source_targets(totals.join(weights, F.col("source").eqNullSafe(F.col("named"))).drop("named"), share, most_repeats)
    per_epoch = F.ceil(F.col("size") / block_words)
    words = F.floor("target")
    slots = (F.floor(words / F.col("size")) * per_epoch + F.ceil(words % F.col("size") / block_words)).cast("long")
    number = Window.orderBy(F.col("source").asc_nulls_last())
    sources = work.store(
        targets.withColumn("slots", F.when(F.col("size") > 0, slots).otherwise(0))
        .withColumn("k", F.row_number().over(number))
        .withColumn("from_slot", F.sum("slots").over(number.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("slots")))
    n_slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    cell = F.sequence(F.floor(F.col("from_slot") * CELLS / n_slots), F.floor((F.col("from_slot") + F.col("slots")) * CELLS / n_slots))
    cells = sources.where("slots > 0").select("k", "slots", "from_slot", F.explode(cell).alias("cell"))
    point = F.pmod(F.pmod("id", F.lit(POINTS)) * GOLDEN, F.lit(POINTS)) / F.lit(float(POINTS))
    drawn = (spark.range(n_slots).select(F.col("id").alias("slot"), (point * n_slots).alias("at"), F.floor(point * CELLS).alias("cell"))
             .join(cells, "cell").where((F.col("at") >= F.col("from_slot")) & (F.col("at") < F.col("from_slot") + F.col("slots")))
             .select("slot", "k", F.floor(F.col("slot") / SLICE_ROWS).alias("slice"), F.lit(1).alias("one")))
    ranked = work.store(_running_total(drawn, "one", "k", "slice", ["slot"], "rank").select("slot", "k", "rank"))
    # The points give a source a few slots more or less than its target needs:
    # surplus ranks fall away, missing ones follow at the end of the schedule.
    missing = (sources.where("slots > 0").join(ranked.groupBy("k").agg(F.count("*").alias("got")), "k", "left")
               .where(F.coalesce("got", F.lit(0)) < F.col("slots"))
               .select("k", F.explode(F.sequence(F.coalesce("got", F.lit(0)), F.col("slots") - 1)).alias("rank")))
    scheduled = (ranked.unionByName(missing.withColumn("slot", F.lit(n_slots) + F.row_number().over(Window.orderBy("rank", "k")) - 1))
                 .join(sources.where("slots > 0"), "k").where("rank < slots"))
    epoch, block = F.floor(F.col("rank") / per_epoch), F.col("rank") % per_epoch
    taken = F.least(F.col("size") - block * block_words, words - epoch * F.col("size") - block * block_words, F.lit(block_words))
    scheduled = scheduled.select("slot", "k", epoch.alias("epoch"), block.cast("long").alias("block"), taken.cast("long").alias("taken"))

    slices = 64 + sized.count() // SLICE_ROWS
    order = F.xxhash64("doc_id", "copy", F.lit(seed))
    named = sources.select(F.col("source").alias("named"), "k")
    lined = _running_total(
        sized.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("named")))
        .select("doc_id", "copy", "size", "k", order.alias("shuffled"), F.pmod(order, F.lit(slices)).alias("slice")),
        "size", "k", "slice", ["shuffled", "doc_id", "copy"], "start")
    pieces = lined.select("k", "doc_id", "copy", "size", "start", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    begins = F.col("block") * block_words
    mix = (pieces.join(scheduled, ["k", "block"])
           .select("slot", "doc_id", "copy", "epoch", F.greatest(F.lit(0), begins - F.col("start")).alias("first_word"),
                   F.least(F.col("size"), begins + F.col("taken") - F.col("start")).alias("end_word"))
           .where("end_word > first_word"))
    return sized, sources.select("source", "size", "target"), work.store(mix)

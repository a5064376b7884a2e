"""Mixing sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents are put in random order and cut into blocks of equal
word counts.  Slot i of the schedule takes the golden-ratio point
frac(i * 0.618...), which falls into one source's stretch of the cumulative
weights; the k-th slot of a source takes its k-th block, and starts over when
the source is used up.  Golden-ratio points fill every stretch evenly, so any
long run of slots already has the target mix.  A source stops at its own number
of blocks, and the few that the points left short of theirs get the rest at the
end, so every source meets its target to half a block.

All of it is joins, windows and aggregates over narrow columns.  A source may
hold any share of the rows: its order is built from many hash cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.session import reused

GOLDEN = 0.6180339887498949
WORDS = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 20
LEAST_BLOCKS = 1000  # of a source that has as many words
GRID = 1024
HASH_CELLS = 4096


def source_targets(sized: DataFrame, weights: int = 3, most: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in code point order, null last, weigh 1, 2, ... `weights`,
    repeating, and share the corpus's total size.  No target exceeds `most`
    times its source; the excess goes to the others by weight.  With sources
    sorted by size per weight the full ones come first, so running sums give
    the level at which the rest settles.
    """
    each = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = each.withColumn("weight", F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(weights)) + 1)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(after)
    each = each.withColumn("level", level.cast("double"))
    settled = F.max(F.when(F.col("source_size") * most > F.col("weight") * F.col("level"), F.col("level"))).over(everything)
    limit = (F.col("source_size") * most).cast("double")
    return each.select("source", "source_size", F.coalesce(F.least(limit, F.col("weight") * settled), limit).alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """(source, slot, pass, block): which block of which source each slot takes.

    `targets` also needs `blocks`, each source's number of blocks.
    """
    wanted = F.round(F.col("target") * F.col("blocks") / F.col("source_size"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    used = reused(targets.filter("source_size > 0").withColumn("wanted", wanted))
    slots = int(used.agg(F.sum("wanted")).first()[0] or 0)
    used = (used.withColumn("high", F.sum("wanted").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
            .withColumn("all", F.max("high").over(Window.partitionBy())))
    stretches = used.filter("wanted > 0").select("source", "blocks", "wanted", (F.col("low") / F.col("all")).alias("low"), (F.col("high") / F.col("all")).alias("high"))
    stretches = stretches.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))))
    points = targets.sparkSession.range(slots + slots // 100).select(F.col("id").alias("slot"), F.expr(f"id * {GOLDEN}D % 1").alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * GRID))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    dealt = points.join(stretches, "cell").filter("point >= low and point < high").withColumn("turn", turn.cast("long")).filter("turn < wanted")
    given = dealt.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("given"))
    short = used.join(given, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("given", F.coalesce("given", F.lit(0))).filter("given < wanted")
    late = short.withColumn("turn", F.explode(F.sequence("given", F.col("wanted").cast("long") - 1)))
    late = late.withColumn("slot", F.row_number().over(Window.orderBy("turn", "source")) + F.lit(slots + slots // 100))
    return (dealt.select("source", "slot", "turn", "blocks").union(late.select("source", "slot", "turn", "blocks"))
            .select("source", "slot", F.expr("turn div blocks").alias("pass"), (F.col("turn") % F.col("blocks")).alias("block")))


def mix_sources(docs: DataFrame, seed: int = 11, weights: int = 3, most: int = 3, slots: int = SLOTS) -> DataFrame:
    """The mix, as stretches of documents: one row for each document and slot that takes words of it.

    `docs` needs doc_id, text and source.  Returns doc_id, size (its words),
    source_size, target, start (which tells rows with one doc_id apart), slot,
    pass (from 0), first_word and words.  A document that the mix never takes,
    as one without words, has one row with a null slot and 0 words.  The same
    rows and seed give the same mix.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark"))
    sized = reused(sized.withColumn("cell", F.pmod("mark", F.lit(HASH_CELLS))))  # three steps read it; the texts are read once
    targets = source_targets(sized, weights, most)
    block = F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / F.lit(slots)))
    length = F.ceil(F.col("source_size") / F.greatest(F.lit(LEAST_BLOCKS), F.round(F.col("source_size") / block)))
    targets = (targets.withColumn("length", F.greatest(F.lit(1), length).cast("long"))
               .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length"))))
    ordered = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (sized.groupBy("source", "cell").agg(F.sum("size").alias("words"))
             .select(F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("words").over(ordered), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source", "cell").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
              .withColumn("start", F.col("base") + F.col("inside")).drop("s", "c", "base", "inside", "cell", "mark"))
    each = targets.withColumnRenamed("source", "s")
    placed = placed.join(each, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    last = F.expr("(start + greatest(size, 1) - 1) div length")
    parts = placed.withColumn("block", F.explode(F.sequence(F.expr("start div length"), last)))
    plan = schedule(targets).withColumnsRenamed({"source": "s", "block": "b"})
    taken = parts.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")) & (F.col("size") > 0), "left")
    first = F.greatest(F.col("start"), F.col("block") * F.col("length"))
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length"))
    return taken.select("doc_id", "size", "source_size", "target", "start", "slot", "pass", (first - F.col("start")).alias("first_word"),
                        F.when(F.col("slot").isNotNull(), end - first).otherwise(0).alias("words"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of `docs`: one row for each pass over a document.

    A document that a pass takes only in part keeps those words, joined by
    single spaces.  doc_id must be unique; documents without words are left out.
    """
    taken = (mix_sources(docs, **options).filter("words > 0").groupBy(F.col("doc_id").alias("_id"), "size", "pass")
             .agg(F.min("first_word").alias("_first"), F.sum("words").alias("_words")))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORDS})"), F.lit(1)), F.col("_first").cast("int") + 1, F.col("_words").cast("int")), " ")
    mixed = docs.join(taken, F.col("doc_id") == F.col("_id")).withColumn("text", F.when(F.col("_words") == F.col("size"), F.col("text")).otherwise(cut))
    return mixed.select(*docs.columns)

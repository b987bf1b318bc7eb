"""Mixing of sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the
number of words its source has sent when it ends, divided by the source's target. All documents,
once for every time their source may be sent, are sorted by that time, so that the sources advance side by
side in the wanted proportions, and the order is cut where the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import WORD_PATTERN
from tessera.operators.ordered import in_ranges, running, stored
from tessera.session import ensure_checkpoint_dir

BLOCK_BITS = 12  # a source's shuffled queue is summed in 4,096 blocks, so no task holds a whole source


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, most_laps: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn. The budget is a share of all
    words. No target exceeds ``most_laps`` times its source; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("turn", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_laps)))
    # A source is held at its limit if, at the level where it just fills, all together stay within the budget.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    sources = sources.withColumns(
        {
            "budget": F.sum("source_size").over(every) * F.lit(float(budget_share)),
            "held": F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, 0)),
            "free": F.coalesce(F.sum("weight").over(fills.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)),
        }
    )
    full = F.col("held") + F.col("free") * F.col("limit") / F.col("weight") <= F.col("budget")
    sources = sources.withColumn("full", full)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * left / open_weight))
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], budget_share: float = 1.0, most_laps: int = 1, seed: int = 1
) -> DataFrame:
    """Schedule ``docs`` (``doc_id``, ``text``, ``source``) so that each source sends its target of words.

    Returns one row per input row in order of virtual finish time: ``doc_id``, ``source``, ``size``
    (words of the text; a null text has 0), ``source_size``, ``target``, ``finish`` (of the document's
    first turn; null for an empty source) and ``taken``, the words the mix takes, repeats counted. A source whose
    target exceeds its size starts over, at most ``most_laps`` times in all. A document during
    which its source reaches the target is sent in two parts that end at different times, so a source's taken words
    equal its target but for rounding. A null source is a source of its own. Rows that repeat an id are scheduled one
    after another; other columns are ignored. Equal input and seed give equal results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    queue = docs.select("doc_id", "source", words.alias("size"), place.alias("place"))
    queue = queue.withColumn("block", F.shiftright("place", 64 - BLOCK_BITS)).checkpoint()

    targets = source_targets(queue, weights, budget_share, most_laps)
    blocks = queue.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before_block", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    blocks = blocks.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    blocks = blocks.withColumnsRenamed({"source": "s", "block": "b"})

    within = Window.partitionBy("source", "block").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("sent", F.sum("size").over(within))
    queue = queue.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    queue = queue.withColumn("end", F.col("before_block") + F.col("sent"))
    queue = stored(queue.select("doc_id", "source", "size", "source_size", "target", "end"), "queues")

    goal = F.round("target").cast("long")
    turns = queue.where((F.col("size") > 0) & (goal > 0)).select("*", F.explode(F.sequence(F.lit(0), F.lit(most_laps - 1))).alias("lap"))
    stop = F.col("end") + F.col("lap") * F.col("source_size")
    start = stop - F.col("size")
    reached = F.least(stop, F.greatest(start, goal))
    parts = F.array(F.struct(reached.alias("sent"), (reached - start).alias("words")), F.struct(stop.alias("sent"), (stop - reached).alias("words")))
    parts = turns.select("source", "end", goal.alias("goal"), F.explode(parts).alias("part")).where("part.words > 0")
    parts = parts.select("source", "end", "part.*", (F.col("part.sent") / F.col("goal")).alias("finish"))
    in_time = [F.col("finish").asc(), F.col("source").asc(), F.col("sent").asc()]
    schedule = running(in_ranges(parts, [], in_time), [], in_time, own=False, before=("sum", F.col("words")))

    budget = targets.agg(F.sum(goal)).first()[0] or 0
    within_budget = schedule.where(F.col("before") < budget).groupBy(F.col("source").alias("s"), F.col("end").alias("e"))
    taken = within_budget.agg(F.sum(F.least("words", F.lit(budget) - F.col("before"))).alias("taken"))
    # Documents with words are told apart by where they end in their source's queue.
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("end") == F.col("e")) & (F.col("size") > 0)
    mix = queue.join(taken, same, "left").withColumns(
        {"taken": F.coalesce("taken", F.lit(0).cast("long")), "finish": F.try_divide("end", "target")})
    return mix.select("doc_id", "source", "size", "source_size", "target", "finish", "taken").orderBy("finish")


def mixed_documents(docs: DataFrame, weights: Sequence[float], budget_share: float = 1.0, most_laps: int = 1, seed: int = 1) -> DataFrame:
    """The documents of the mix, each as often as it is taken, to the nearest whole copy.

    Rows with equal id, source and text are all taken as often as the first of them. Ids may be null or
    repeated; rows without words leave.
    """
    keyed = docs.withColumn("key__", F.xxhash64("doc_id", "source", "text"))
    plan = mix_sources(keyed.select(F.col("key__").alias("doc_id"), "source", "text"), weights, budget_share, most_laps, seed).where("size > 0")
    copies = plan.groupBy(F.col("doc_id").alias("key__")).agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies__"))
    mixed = keyed.join(copies.where("copies__ > 0"), "key__")
    return mixed.withColumn("copies__", F.explode(F.sequence(F.lit(1), F.col("copies__")))).select(docs.columns)

"""Mixing sources to target weights with a low-discrepancy schedule.

Multiples of the golden ratio, taken modulo one, fall into the sources'
cumulative shares, which makes a schedule of slots in which every stretch
already has the target proportions. A source's documents are shuffled, laid
end to end and cut into blocks of equally many words; its k-th slot takes the
k-th block, starting over when the blocks run out. A document is taken as
often as the blocks that cover its words.

Running totals over a source are made in two steps, within bounded shuffled
chunks and then over the chunks, so a source with most of the rows is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puntuale.session import run_folder

GOLDEN = 0.6180339887498949
MAX_REPEATS = 3


def word_count(text: str) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``, one per source.

    Sources in code-point order, null last, get the weights in turn. Targets
    share the total size by weight, but stop at three times the source's size;
    what that leaves over is shared among the others again. Taking sources in the
    order of that cap per weight, and the earlier ones as capped, the share per
    weight left for the others rises while caps bind and falls afterwards; its
    highest value is the one that holds.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_REPEATS))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").cast("binary").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    leveled = capped.withColumn("share", share)
    level = F.max("share").over(everything)
    return (leveled.withColumn("level", level)
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def _running_total(rows: DataFrame, key: str, chunk: str, order: list, amount: str, name: str) -> DataFrame:
    """Add the total of ``amount`` over the earlier rows of a key, in the order of chunk and ``order``."""
    chunks = rows.groupBy(key, chunk).agg(F.sum(amount).alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(key, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(starts, [key, chunk]).withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_start", "_within"))


def schedule(plan: DataFrame, slots: int, chunk_slots: int = 50_000) -> DataFrame:
    """``source_no, turn``: which source each slot takes, and how many slots that source had before.

    ``plan`` has ``source_no`` and the bounds ``lower`` and ``upper`` of each
    source's share of the interval from 0 to 1. It is one row per source.
    """
    spark = plan.sparkSession
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1.0).alias("_point"))
    bounds = F.broadcast(plan.select("source_no", "lower", "upper"))
    given = points.join(bounds, (F.col("_point") >= F.col("lower")) & (F.col("_point") < F.col("upper")))
    given = given.select("slot", "source_no", F.floor(F.col("slot") / chunk_slots).alias("_chunk"), F.lit(1).alias("_one"))
    return _running_total(given, "source_no", "_chunk", ["slot"], "_one", "turn").select("slot", "source_no", "turn")


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), block_words: int = 4096,
        blocks_per_source: int = 256, chunk_documents: int = 20_000, seed: int = 17) -> DataFrame:
    """Per document: ``size`` in words, ``source_size``, the source's ``target`` and ``taken`` words.

    Blocks have about ``block_words`` words, fewer in a source that would have
    under ``blocks_per_source`` blocks. The last slot of a source takes only the
    words its target still lacks, and no block is taken more than three times.
    Documents without words are never taken. Equal input gives equal output;
    rows that repeat an id count as documents of their own.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix")
    documents.select("doc_id", "source", word_count("text").alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_documents"))
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    blocks = F.greatest(F.least("source_size", F.lit(blocks_per_source)), F.ceil(F.col("source_size") / block_words))
    block = F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.greatest(F.lit(1), blocks)))
    counted = (source_targets(sources.select("source", "source_size"), weights)
               .withColumn("source_no", F.row_number().over(by_name)).withColumn("block", block.cast("long"))
               .withColumn("goal", F.round("target").cast("long"))
               .withColumn("slots", F.ceil(F.col("goal") / F.col("block")))
               .join(sources.select(F.col("source").alias("_name"), "_documents"), F.col("source").eqNullSafe(F.col("_name")))
               .drop("_name"))
    # A few slots more than needed for everyone, so that the smallest share is also met.
    share = F.when(F.col("slots") > 0, F.col("slots") + 8).otherwise(0)
    upto = Window.orderBy("source_no")
    all_shares = F.greatest(F.lit(1), F.sum(share).over(Window.partitionBy()))
    plan = (counted.withColumn("upper", F.sum(share).over(upto) / all_shares)
            .withColumn("lower", (F.sum(share).over(upto) - share) / all_shares))
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    needed, n_sources = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    slots = schedule(plan, int(1.25 * (needed + 8 * n_sources)))

    goals = F.broadcast(plan.select("source_no", "source_size", "block", "goal"))
    turns = slots.join(goals, "source_no").where(F.col("turn") * F.col("block") < F.col("goal"))
    blocks = F.ceil(F.col("source_size") / F.col("block"))
    reach = F.least("block", F.col("goal") - F.col("turn") * F.col("block"))
    taken_blocks = (turns.select("source_no", (F.col("turn") % blocks).alias("block_no"),
                                 F.floor(F.col("turn") / blocks).alias("_pass"), reach.alias("_reach"))
                    .where(F.col("_pass") < MAX_REPEATS)
                    .groupBy("source_no", "block_no").agg(F.collect_list("_reach").alias("reaches")))

    placed = sized.join(F.broadcast(plan.select(F.col("source").alias("_name"), "source_no", "source_size", "target",
                                                "block", "_documents")), F.col("source").eqNullSafe(F.col("_name")))
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    chunk = F.pmod(shuffled, F.floor(F.col("_documents") / chunk_documents) + 1)
    placed = _running_total(placed.withColumn("_chunk", chunk), "source_no", "_chunk",
                            [F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size"], "size", "start")
    placed = placed.withColumn("_row", F.monotonically_increasing_id())
    placed.select("_row", "doc_id", "size", "source_size", "target", "source_no", "start", "block") \
        .write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    return _taken_words(placed, taken_blocks)


def _taken_words(placed: DataFrame, taken_blocks: DataFrame) -> DataFrame:
    """Cut each document at the block borders and add up what the slots of each block take of it."""
    first, last = F.floor(F.col("start") / F.col("block")), F.floor((F.col("start") + F.col("size") - 1) / F.col("block"))
    pieces = (placed.where("size > 0").withColumn("block_no", F.explode(F.sequence(first, last)))
              .withColumn("_from", F.greatest(F.lit(0), F.col("start") - F.col("block_no") * F.col("block")))
              .withColumn("_to", F.least("block", F.col("start") + F.col("size") - F.col("block_no") * F.col("block"))))
    words = F.aggregate("reaches", F.lit(0).cast("long"), lambda total, reach: total + F.greatest(
        F.lit(0), F.least(reach, F.col("_to")) - F.col("_from")))
    taken = (pieces.join(taken_blocks, ["source_no", "block_no"]).withColumn("_words", words)
             .groupBy("_row").agg(F.sum("_words").alias("taken")))
    return (placed.join(taken, "_row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))

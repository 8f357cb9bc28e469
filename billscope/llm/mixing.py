"""Mix sources to target weights, in fixed-length blocks of words.

Each source's documents are packed end to end into blocks.  An output shard has a
fixed number of slots; a multinomial draw says how many of them each source fills.
A source's slots are numbered across shards, and its pseudorandom permutation maps
the number to one of its blocks, with a new permutation for every pass.  Slots and
blocks are then joined by that index, so no document list is ever shuffled as a
whole and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from billscope.sinks.tables import store_table

#: Most times a source's words may be repeated.
MAX_PASSES = 3
#: Documents packed end to end in one bin, about.
BIN_DOCUMENTS = 5_000

WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """``sizes``: doc_id, size, source_size and target of its source; ``placed``:
    where in the source's run of blocks each document's words are (source_no,
    doc_id, start, end, first_block); ``slots``: which block each output slot
    takes (shard, source_no, block)."""

    sizes: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def parts(self) -> Column:
        """Numbers of the blocks, from ``first_block``, that a document is in."""
        return F.sequence(F.floor(F.col("start") / self.block_words), F.floor((F.col("end") - 1) / self.block_words))

    def span(self, part: Column) -> tuple[Column, Column]:
        """First word and end, in the run, of a document's share of a block."""
        return F.greatest("start", part * self.block_words), F.least("end", (part + 1) * self.block_words)


def target_sizes(sizes: list[int], weights: list[float], most: float = MAX_PASSES) -> list[float]:
    """Share the total size by weight; a source stops at ``most`` times its
    size and the excess is shared again, until none is above."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if left * weights[i] / weight >= most * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        open_sources -= full
        left = sum(sizes) - sum(targets[i] for i in range(len(sizes)) if i not in open_sources)
    return targets


def _step(blocks: int, source: int, turn: int, seed: int) -> int:
    """Factor of the permutation ``i -> (factor * i + shift) mod blocks``."""
    step = int(blocks * np.random.default_rng([seed, source, turn]).uniform(0.3, 0.7)) | 1
    while gcd(step, blocks) > 1:
        step += 1
    return step


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block_words: int = 64,
                shard_slots: int = 8192, seed: int = 17) -> Mix:
    """Plan a mix as large as ``documents`` (``doc_id``, ``text``, ``source``).

    Sources in code-point order, null last, take ``weights`` in turn.  A text's
    size is its number of words (runs other than space and controls 9-13; null
    texts have 0).  One row per source, the mix's settings, is held by the
    driver.  Within a shard the draw is multinomial on what remains after each
    source's whole slots, so a source stays within a slot or two of its share
    in every shard.  An empty table gives an empty mix.
    """
    spark = documents.sparkSession
    sized = store_table(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")) \
        .orderBy(F.col("source").asc_nulls_last()).collect()
    targets = target_sizes([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], t, 1 + r["documents"] // BIN_DOCUMENTS) for i, (r, t) in enumerate(zip(found, targets))],
        "source_no int, source string, source_size long, target double, bins long")
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")

    order = F.xxhash64("doc_id", F.lit(seed))
    binned = placed.where("size > 0").withColumn("bin", F.pmod(order, F.col("bins")))
    before = Window.partitionBy("source_no", "bin").orderBy(order, "doc_id")
    binned = binned.withColumn("end", F.sum("size").over(before)).withColumn("start", F.col("end") - F.col("size"))
    bins = binned.groupBy("source_no", "bin").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    bins = store_table(bins.withColumn("first_block", F.sum("blocks").over(
        Window.partitionBy("source_no").orderBy("bin")) - F.col("blocks")), "bins")
    packed = store_table(binned.join(bins, ["source_no", "bin"])
                         .select("source_no", "doc_id", "start", "end", "first_block"), "packed")

    blocks = {r["source_no"]: int(r["n"]) for r in bins.groupBy("source_no").agg(F.sum("blocks").alias("n")).collect()}
    filled = [(i, blocks[i], targets[i] * blocks[i] / found[i]["size"]) for i in sorted(blocks)]
    return Mix(placed.select("doc_id", "size", "source_size", "target"), packed,
               _slots(spark, filled, shard_slots, seed), block_words)


def _slots(spark, filled: list[tuple[int, int, float]], shard_slots: int, seed: int) -> DataFrame:
    """Slots of every shard with the block that each takes.  ``filled`` has each
    source's number, its blocks and the slots it should fill in all."""
    numbers, _, wanted = map(np.array, zip(*filled)) if filled else (np.zeros(0, int),) * 3
    total = int(round(wanted.sum())) if filled else 0
    shares = wanted / max(wanted.sum(), 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                exact = shares * min(shard_slots, total - shard * shard_slots)
                counts = np.floor(exact + 1e-9)
                rest = np.maximum(exact - counts, 0)
                left = int(round(exact.sum() - counts.sum()))
                if left:
                    counts += np.random.default_rng([seed, shard]).multinomial(left, rest / rest.sum())
                yield pd.DataFrame({"shard": shard, "source_no": numbers, "slots": counts.astype(int)})

    shards = spark.range(-(-total // shard_slots)).mapInPandas(draw, "shard long, source_no int, slots long")
    passes = spark.createDataFrame(
        [(i, n, [_step(n, i, turn, seed) for turn in range(MAX_PASSES)], [(seed + 7919 * turn) % n for turn in range(MAX_PASSES)])
         for i, n, _ in filled], "source_no int, blocks long, steps array<long>, shifts array<long>")
    last = F.sum("slots").over(Window.partitionBy("source_no").orderBy("shard"))
    # Joined before the slots are listed: their number is not in Spark's size
    # estimates, so a later join could broadcast them all.
    numbered = shards.withColumn("last", last).where("slots > 0").join(passes, "source_no") \
        .withColumn("number", F.explode(F.sequence(F.col("last") - F.col("slots"), F.col("last") - 1)))
    turn = F.floor(F.col("number") / F.col("blocks")).cast("int")
    # A draw may go a few slots past the last pass; those stay empty.
    return numbered.where(turn < MAX_PASSES).select(
        "shard", "source_no", ((F.col("number") % F.col("blocks") * F.get("steps", turn) + F.get("shifts", turn))
                               % F.col("blocks")).alias("block"))


def words_taken(mix: Mix) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and
    ``taken``, the words the mix takes of it, repeats counted."""
    used = mix.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    low, high = mix.span(F.col("part"))
    pieces = mix.placed.withColumn("part", F.explode(mix.parts())).select(
        "source_no", (F.col("first_block") + F.col("part")).alias("block"), "doc_id", (high - low).alias("words"))
    taken = pieces.hint("merge").join(used, ["source_no", "block"]).groupBy("doc_id") \
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return mix.sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_blocks(mix: Mix, documents: DataFrame) -> DataFrame:
    """The mix itself: ``shard``, ``source_no``, ``block`` and ``text``, up to
    ``block_words`` words joined by spaces.  A block can be in several slots."""
    words = documents.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))

    def piece(part: Column) -> Column:
        low, high = mix.span(part)
        return F.struct((F.col("first_block") + part).alias("block"), low.alias("place"), F.array_join(F.slice(
            "words", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")), " ").alias("text"))

    texts = mix.placed.join(words, "doc_id").select("source_no", F.explode(F.transform(mix.parts(), piece)).alias("p")) \
        .groupBy("source_no", "p.block").agg(F.array_sort(F.collect_list(F.struct("p.place", "p.text"))).alias("parts"))
    return mix.slots.hint("merge").join(texts, ["source_no", "block"]) \
        .select("shard", "source_no", "block", F.array_join(F.col("parts.text"), " ").alias("text"))

"""Groups of near-duplicate documents by SuperMinHash.

A document is the set of its distinct five-word shingles.  In a SuperMinHash
signature every shingle holds a *permutation* of the signature's places, so it
takes rank 0 at one place, rank 1 at another and so on; a place keeps the least
rank plus random fraction.  Ranks of one shingle differ between places, which
makes the estimate less variable than with independent hashes, and as soon as
every place has a value, later ranks can't lower any: most documents stop after
one or two of the ranks.  The permutations are ``(a * rank + b) mod places`` for
a prime number of places, under which any two places meet any two ranks equally
often - all that the estimate's variance depends on.

Documents with equal sets become one member first.  Members that agree on a band
of signature places are compared with the first few members of the band ("hubs"),
on their full sets, and joined to components.  Bands that still hold several
components are searched by prefix filter: with shingles in order of rarity, two
similar sets share one of their first few.  So a large group of copies costs a few
comparisons per member rather than one per pair, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from billscope.llm.words import distinct, mix, runs, shingle_sets, shingles, split_words
from billscope.operators.components import connected_components
from billscope.sinks.tables import store_table

#: Places of a signature; a prime.
PLACES = 67
#: Members of a band that all others are compared with.
HUBS = 3
#: Most bits of the bitmap that texts are looked up in (16 MB).
ID_SLOTS = 1 << 27


def super_minhash(values: np.ndarray, row: np.ndarray, n_rows: int, places: int = PLACES) -> np.ndarray:
    """Signatures of ``n_rows`` sets; ``values[i]`` is a member of set
    ``row[i]``.  Shape (n_rows, places); empty sets keep the largest value."""
    out = np.full(n_rows * places, np.iinfo(np.uint64).max, np.uint64)
    step = (values >> np.uint64(32)) % np.uint64(places - 1) + np.uint64(1)
    place = values % np.uint64(places)
    for rank in range(places):
        if not len(values):
            break
        fraction = mix(values + np.uint64((rank + 1) * 0xD1342543DE82EF95 % (1 << 64))) >> np.uint64(32)
        np.minimum.at(out, row * places + place.astype(np.int64), np.uint64(rank << 32) | fraction)
        open_rows = out.reshape(n_rows, places).max(axis=1) >= np.uint64((rank + 1) << 32)
        keep = open_rows[row]
        values, row, step = values[keep], row[keep], step[keep]
        place = (place[keep] + step) % np.uint64(places)
    return out.reshape(n_rows, places)


def band_rows(percent: int, places: int = PLACES) -> int:
    """Most places a band can have while a pair of ``percent`` similarity is
    missed by all bands less than once in 100,000 times."""
    s = percent / 100
    return max(r for r in range(1, 9) if r == 1 or (1 - s ** r) ** (places // r) < 1e-5)


def _sketches(size: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for low, high in runs(texts):
                words = split_words(texts[low:high])
                values, row = shingles(words.hash, words.row, size)
                cuts = np.searchsorted(row, np.arange(high - low + 1))
                sets = [distinct(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                counts = np.fromiter(map(len, sets), np.int64, len(sets))
                values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), counts)
                signature = super_minhash(values, row, len(sets))
                bands = []
                for k in range(PLACES // rows):
                    total = np.full(len(sets), k + 1, np.uint64)
                    for place in range(k * rows, (k + 1) * rows):
                        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + signature[:, place])
                    bands.append(total.view(np.int64))
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[low:high], "n_shingles": counts,
                    "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set_b": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "bands": list(np.stack(bands, axis=1))})
    return run


def _similar(size: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hubs, members = batch["hub_text"].tolist(), batch["member_text"].tolist()
            linked, known = np.zeros(len(batch), bool), (None, None)
            for low, high in runs([h + m for h, m in zip(hubs, members)]):
                own = shingle_sets(members[low:high], size)
                for i in range(low, high):
                    if hubs[i] != known[0]:
                        known = (hubs[i], shingle_sets([hubs[i]], size)[0])
                    both = len(np.intersect1d(own[i - low], known[1], assume_unique=True))
                    linked[i] = 100 * both >= percent * (len(own[i - low]) + len(known[1]) - both)
            yield batch.loc[linked, ["member", "hub"]]
    return run


def near_duplicates(documents: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Link documents whose shingle sets have ``100 * intersection >= percent *
    union`` and return, per document, ``n_shingles``, ``component_id`` (the
    least ``doc_id`` reachable over links) and ``kept`` (whether that is the
    document itself).

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; other
    columns are ignored.  Letters A-Z count as a-z.  A text with fewer than
    ``size`` words is one shingle; a null, empty or blank text has none and is
    linked with nothing.  An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    sketches = store_table(texts.mapInPandas(
        _sketches(size, band_rows(percent)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    key = ["set_a", "set_b", "n_shingles"]
    sets = sketches.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("member"), F.any_value("bands").alias("bands"))
    sets = store_table(sets, "sets")
    banded = sets.select("member", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    banded = store_table(banded.join(shared, "band"), "bands")
    bodies = store_table(_with_ids(texts, banded.select("member").distinct()), "texts")
    links = store_table(_compared(_hub_pairs(banded), bodies, size, percent), "links")
    placed = banded.join(connected_components(links, "member", "hub").withColumnRenamed("node", "member"), "member", "left") \
        .withColumn("component", F.coalesce("component", "member"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max("members").alias("members")) \
        .where((F.col("low") < F.col("high")) & (F.col("members") > HUBS + 1)).select("band")
    rest = store_table(placed.join(mixed, "band").select("member", "component").distinct(), "members")
    more = _compared(_prefix_pairs(rest, bodies, size, percent), bodies, size, percent)
    found = connected_components(links.unionByName(more), "member", "hub")
    groups = sets.select(*key, "member").join(found.withColumnRenamed("node", "member"), "member", "left") \
        .select(*key, F.coalesce("component", "member").alias("component"))
    return sketches.select("doc_id", *key).join(groups, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _with_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts whose id is in ``wanted``, and a few others.

    Hashed ids are looked up in a bitmap of at most ID_SLOTS bits, so that the
    texts need no shuffle; a fuller bitmap lets more others through."""
    slots = min(ID_SLOTS, max(1 << 15, 16 * wanted.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bits = wanted.select(F.col("member").alias("doc_id")).groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return texts.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket")) \
        .where(F.getbit(byte, (at % 8).cast("int")) == 1).select("doc_id", "text")


def _hub_pairs(banded: DataFrame) -> DataFrame:
    """Each member with the first HUBS members of its bands."""
    hubs = banded.select("band", F.col("member").alias("hub")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("band").orderBy("hub"))).where(F.col("rank") <= HUBS)
    return banded.join(hubs, "band").where("member > hub").select("member", "hub").distinct()


def _compared(pairs: DataFrame, bodies: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return pairs.join(bodies.toDF("member", "member_text"), "member").join(bodies.toDF("hub", "hub_text"), "hub") \
        .mapInPandas(_similar(size, percent), "member long, hub long")


def _prefix_pairs(members: DataFrame, bodies: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of members of different components that can be similar.

    With every set's shingles in order of rarity, let the first one that two
    sets share be at places p and q.  They have at most min(n - p, m - q)
    shingles in common, which must do for the similarity.  Shingles of one
    member only can't be shared, they just take up the first places.  On each
    shingle, members of its most common component are not paired with each
    other, nor even listed as partners."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for low, high in runs(texts):
                yield pd.DataFrame({"member": batch["member"].to_numpy()[low:high],
                                    "component": batch["component"].to_numpy()[low:high],
                                    "shingles": [x.view(np.int64) for x in shingle_sets(texts[low:high], size)]})

    held = store_table(members.join(bodies.withColumnRenamed("doc_id", "member"), "member").select(
        "member", "component", "text").mapInPandas(sets, "member long, component long, shingles array<long>"), "sets")
    each = held.select("member", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("member")
    first = each.join(shared, "shingle").withColumn("place", F.col("n") - F.count(F.lit(1)).over(own) - 1
                                                    + F.row_number().over(own.orderBy("holders", "shingle"))) \
        .where(100 * (F.col("n") - F.col("place")) >= percent * F.col("n")) \
        .select("shingle", "member", "component", "n", "place")
    first = store_table(first, "prefixes")
    common = first.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members")) \
        .groupBy("shingle").agg(F.max_by("component", F.struct("members", "component")).alias("common"))
    few = first.join(common, "shingle").where("component <> common").select(
        "shingle", F.col("member").alias("other"), F.col("component").alias("other_component"),
        F.col("n").alias("m"), F.col("place").alias("other_place"))
    most = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place"))
    possible = (F.col("component") != F.col("other_component")) & ((100 + percent) * most >= percent * (F.col("n") + F.col("m")))
    return first.join(few, (first["shingle"] == few["shingle"]) & possible).select(
        F.greatest("member", "other").alias("member"), F.least("member", "other").alias("hub")).distinct()

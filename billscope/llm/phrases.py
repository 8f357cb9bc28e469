"""Mine phrases: words that occur together more often than their parts alone would.

Counts are exact.  Texts are dealt into chunks of one language and their words
numbered; only words frequent enough to be part of a phrase keep a number.  Each
chunk counts its phrases in a quotient filter: the packed word numbers go through an
invertible permutation, whose leading bits are the quotient and name a slot, and the
rest, the remainder, is kept in full.  So slots fill evenly, whatever the words, a
filter is little more than its remainders in order, and every phrase can be read
back from it.  Filters are cut at the same quotients everywhere and merged part by
part.

Pairs are counted first.  Each chunk learns which of its pairs are frequent and
counts longer phrases only where all of their pairs are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from billscope.llm.language_model import pack, unpack
from billscope.llm.words import mix, span_hashes
from billscope.sinks.tables import store_table

#: Bytes of a chunk, about, and words behind one part of all filters.
CHUNK_BYTES, PART_WORDS = 3_000_000, 4_000_000
#: Leading bits of a permuted phrase that its slot stands for.
QUOTIENT_BITS = 16
#: Parts that number the words among themselves.
NUMBERING = 256

_KIND = np.zeros(256, np.int8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2

U = np.uint64


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that :func:`billscope.llm.words.mix` took to ``x``."""
    x = (x ^ (x >> U(31)) ^ (x >> U(62))) * U(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> U(27)) ^ (x >> U(54))) * U(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> U(30)) ^ (x >> U(60))


class CountingFilter(NamedTuple):
    """Phrases of up to four words with their counts, sorted.

    ``first`` is the permuted first pair of word numbers, ``second`` the other
    pair, with 0 for no word."""

    first: np.ndarray
    second: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> tuple[CountingFilter, np.ndarray]:
        """Count phrases, given as rows of four word numbers; also returns each
        phrase's place in the filter."""
        words = words.astype(U)
        second = words[:, 2] << U(32) | words[:, 3]
        return cls._sum(mix((words[:, 0] << U(32) | words[:, 1]) ^ mix(second)), second, np.ones(len(words), np.int64))

    @classmethod
    def merge(cls, filters: list[CountingFilter]) -> tuple[CountingFilter, np.ndarray]:
        return cls._sum(*map(np.concatenate, zip(*filters)))

    @classmethod
    def _sum(cls, first: np.ndarray, second: np.ndarray, count: np.ndarray) -> tuple[CountingFilter, np.ndarray]:
        # A stable sort only merges what comes in sorted stretches.
        order = np.lexsort((second, first)) if second.any() else np.argsort(first, kind="stable")
        first, second = first[order], second[order]
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(first)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        start = np.flatnonzero(new)
        return cls(first[start], second[start], np.add.reduceat(count[order], start) if len(start) else count), place

    def words(self) -> np.ndarray:
        """The phrases, as rows of four word numbers."""
        pair = unmix(self.first) ^ mix(self.second)
        return np.stack([pair >> U(32), pair & U(0xFFFFFFFF), self.second >> U(32), self.second & U(0xFFFFFFFF)], axis=1).astype(np.int64)

    def take(self, chosen: np.ndarray | slice) -> CountingFilter:
        return CountingFilter(*(x[chosen] for x in self))

    def parts(self, n: int) -> Iterator[tuple[int, CountingFilter]]:
        """The filter cut at the same quotients into ``n`` parts, without empty ones."""
        part = ((self.first >> U(32)) * U(n) >> U(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=n))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(part[a]), self.take(slice(a, b))

    def pack(self) -> dict[str, object]:
        """First slot, how many phrases each slot holds, remainders and counts."""
        slot = (self.first >> U(64 - QUOTIENT_BITS)).astype(np.int64)
        rest = pack(self.first)[:len(self.first) * (8 - QUOTIENT_BITS // 8)]  # without the quotient's bytes
        return {"slot": int(slot[0]), "held": pack(np.bincount(slot - slot[0]).astype(np.int32)), "rest": rest,
                "second": pack(self.second) if self.second.any() else b"", "count": pack(self.count)}

    @classmethod
    def unpack(cls, row: object) -> CountingFilter:
        held = unpack(row.held, np.int32)
        slot, count = np.repeat(np.arange(len(held)) + row.slot, held).astype(np.uint16), unpack(row.count, np.int64)
        first = unpack(row.rest + pack(slot), U)
        return cls(first, unpack(row.second, U) if row.second else np.zeros(len(count), U), count)


_FILTER = "slot int, held binary, rest binary, second binary, count binary"


def _chunk(lang: str, texts: list[str]) -> pa.RecordBatch:
    """A chunk's row: its words as numbers in its own vocabulary, 0 where a phrase
    can't go on, and the vocabulary with counts."""
    text = ("\n".join(texts) + "\n").encode().lower()
    data = np.frombuffer(b"\n" + text, np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero((kind[1:] > 0) != (kind[:-1] > 0)) + 1
    start, end = edges[0::2], edges[1::2]
    _, at, which, count = np.unique(span_hashes(data, start, end, False), return_index=True, return_inverse=True, return_counts=True)
    breaks = np.searchsorted(np.flatnonzero(kind == 2), start)
    apart = np.flatnonzero(breaks[1:] > breaks[:-1]) + 1
    words = [text[a - 1:b - 1].decode() for a, b in zip(start[at].tolist(), end[at].tolist())]
    return pa.RecordBatch.from_pydict({
        "chunk": [uuid.uuid4().int >> 65], "lang": [lang], "total": [len(start)], "tokens": [pack(np.insert(which + 1, apart, 0).astype(np.int32))],
        "words": [words], "counts": [count]})


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each batch; only one chunk's texts are copied at a time."""
    for batch in batches:
        piece = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
        for k in np.unique(piece):
            part = batch.filter(pa.array(piece == k))
            for lang in pc.unique(part["lang"]):
                yield _chunk(lang.as_py(), part["text"].filter(pc.equal(part["lang"], lang)).to_pylist())


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks with the corpus's word numbers in place of their own."""
    for batch in batches:
        tokens = []
        for row in batch.itertuples():
            own = unpack(row.tokens, np.int32)
            number = np.zeros(own.max() + 1, np.uint32)
            number[np.asarray(row.places) + 1] = row.numbers
            own = number[own]
            gap = own == 0
            tokens.append(pack(own[~(gap & np.append(False, gap[:-1]))]))  # one 0 says as much as many
        yield batch[["chunk", "lang"]].assign(tokens=tokens)


def _windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """All rows of ``size`` neighbouring numbers, filled up to four with 0."""
    out = np.zeros((max(len(tokens) - size + 1, 0), 4), np.uint32)
    for k in range(size):
        out[:, k] = tokens[k:k + len(out)]
    return out


def _pairs(tokens: np.ndarray) -> tuple[np.ndarray, CountingFilter, np.ndarray]:
    """Where two words stand side by side, the filter of these pairs, and each
    pair's place in it."""
    windows = _windows(tokens, 2)
    at = np.flatnonzero((windows[:, :2] > 0).all(axis=1))
    return at, *CountingFilter.of(windows[at])


def phrase_counts(chunks: DataFrame, parts: int, least: int) -> DataFrame:
    """``lang``, ``numbers`` (two to four word numbers) and ``a``, the occurrences,
    of all phrases that occur ``least`` times or more."""
    sent = f"chunk long, lang string, part int, {_FILTER}"

    def rows(chunk: int, lang: str, found: CountingFilter) -> list[dict]:
        return [{"chunk": chunk, "lang": lang, "part": part, **piece.pack()} for part, piece in found.parts(parts)]

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if found := rows(row.chunk, row.lang, _pairs(unpack(row.tokens, np.uint32))[1]):
                    yield pd.DataFrame(found)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        """Tells each chunk which of its phrases are frequent; the first row also
        holds these phrases."""
        filters = [CountingFilter.unpack(row) for row in group.itertuples()]
        total, place = CountingFilter.merge(filters)
        often, cuts = total.count >= least, np.cumsum([0, *(len(f.first) for f in filters)])
        best = total.take(often)
        out = group[["chunk", "lang", "part"]].assign(
            size=np.diff(cuts), often=[np.packbits(often[place[a:b]]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], numbers=b"", a=b"")
        out.iloc[0, -2:] = best.words().tobytes(), best.count.tobytes()
        return out

    def count_longer(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(chunk) or not len(answers):
            return pd.DataFrame()
        tokens = unpack(chunk["tokens"].iloc[0], np.uint32)
        at, _, place = _pairs(tokens)
        often = np.concatenate([np.unpackbits(np.frombuffer(r.often, np.uint8), count=r.size)
                                for r in answers.sort_values("part").itertuples()]).astype(bool)
        good = np.zeros(len(tokens) + 2, bool)
        good[at] = often[place]
        three = np.flatnonzero(good[:-1] & good[1:])
        four = three[good[three + 2]] if len(three) else three
        found, _ = CountingFilter.of(np.concatenate([_windows(tokens, 3)[three], _windows(tokens, 4)[four]]))
        return pd.DataFrame(rows(int(chunk["chunk"].iloc[0]), chunk["lang"].iloc[0], found))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words = np.frombuffer(row.numbers, np.int64).reshape(-1, 4)
                yield pd.DataFrame({"lang": row.lang, "numbers": [w[w > 0] for w in words], "a": np.frombuffer(row.a, np.int64)})

    merged = "chunk long, lang string, part int, size int, often binary, numbers binary, a binary"
    pairs = store_table(chunks.mapInPandas(count_pairs, sent).groupBy("lang", "part").applyInPandas(merge, merged), "pairs")
    longer = chunks.groupBy("chunk").cogroup(pairs.select("chunk", "part", "size", "often").groupBy("chunk")) \
        .applyInPandas(count_longer, sent).groupBy("lang", "part").applyInPandas(merge, merged)
    return pairs.select("lang", "numbers", "a").unionByName(longer.select("lang", "numbers", "a")) \
        .where("length(a) > 0").mapInPandas(read, "lang string, numbers array<long>, a long")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases with the cut that tells their words apart best: ``l`` and ``r`` count
    the parts, and ``score`` is ``floor(2000000 * a / (l + r))``.

    ``counts`` has ``lang``, ``numbers`` and ``a`` of phrases and single words.  Of
    the cuts, that with the lowest score counts, the leftmost on ties.  Phrases that
    lie within a longer one with at least 80% of their occurrences are left out."""
    size, key = F.size("numbers"), ["lang", "numbers"]
    phrases = counts.where(size > 1)
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "*", F.slice("numbers", F.lit(1), F.col("k")).alias("left"), F.slice("numbers", F.col("k") + 1, size - F.col("k")).alias("right"))
    parts = [counts.select("lang", F.col("numbers").alias(side), F.col("a").alias(side[0])) for side in ("left", "right")]
    exact = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    scored = cut.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"]).withColumn("score", exact) \
        .groupBy(*key, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select(*key, "a", "best.l", "best.r", "best.score")

    def within(numbers: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(2), F.size(numbers) - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.size(numbers) - n + 1), lambda at: F.slice(numbers, at, n))))

    around = phrases.where(size > 2).select("lang", F.col("a").alias("longer"), F.explode(within(F.col("numbers"))).alias("numbers")) \
        .groupBy(*key).agg(F.max("longer").alias("longer"))
    return scored.join(around, key, "left").where("longer is null or 5 * longer < 4 * a").drop("longer")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Phrases have two to four words, occur ``least`` times or more and don't go across
    punctuation or line breaks; A-Z count as a-z.  A null language is ``und``.  Null
    and empty texts hold no words; repeated rows count as often as they occur."""
    own = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    chunks = store_table(own.mapInArrow(
        _chunks, "chunk long, lang string, total long, tokens binary, words array<string>, counts array<long>"), "chunks")
    totals = chunks.groupBy("lang").agg(F.sum("total").alias("n"))
    numbering = Window.partitionBy("part").orderBy("lang", "word")
    words = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")) \
        .agg(F.sum("w.counts").alias("a")).where(F.col("a") >= least) \
        .withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBERING))) \
        .select("lang", "word", "a", (F.row_number().over(numbering) * NUMBERING + F.col("part")).alias("number"))
    words = store_table(words, "words")
    known = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"]) \
        .groupBy("chunk").agg(F.collect_list(F.struct("place", "number")).alias("known"))
    numbered = store_table(chunks.select("chunk", "lang", "tokens").join(known, "chunk").select(
        "chunk", "lang", "tokens", F.col("known.place").alias("places"), F.col("known.number").alias("numbers"))
        .mapInPandas(_numbered, "chunk long, lang string, tokens binary"), "numbered")
    parts = 1 + (chunks.agg(F.sum("total")).first()[0] or 0) // PART_WORDS
    counts = store_table(phrase_counts(numbered, parts, least).unionByName(
        words.select("lang", F.array("number").alias("numbers"), "a")), "counts")

    best = [F.desc("score"), F.desc("a")]
    top = score_phrases(counts).withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = top.select("*", F.posexplode("numbers").alias("at", "number")).join(words.select("lang", "number", "word"), ["lang", "number"]) \
        .groupBy("lang", "numbers", "a", "l", "r", "score").agg(text.alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long")
    return named.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

"""Find benchmark items in documents by SimHash of item-sized windows.

A document is read through windows as long as each benchmark item.  The 64 bits
of a window's SimHash are the signs of a sum over its five-word shingles, so
similar windows differ in few bits.  Fingerprints are looked up by each of their
eight bytes: two fingerprints within 23 bits of each other have a byte in which
they differ by at most two bits, so the byte tables return every item within that
radius.  What they return is compared exactly: shingles weigh as often as they
occur, and the similarity is the share of the item's weight that the window holds
(both are of one size, so it is the same from either side).  Windows without any shingle of an item of their length have similarity
0 and are not fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from billscope.llm.words import distinct, runs, shingles, split_words

#: Bits that fingerprints may differ in.  At similarity 0.8 about 13 are
#: expected, with a standard deviation of 3.
RADIUS = 23
#: Windows fingerprinted at once.
WINDOWS = 20_000

_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def fingerprints(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of ``values[start:end]`` for each pair, as rows of eight bytes."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(total[end] > total[start], axis=1)


def weighted_similarity(window: np.ndarray, item: np.ndarray) -> float:
    """Share of the item's shingles, counted as often as they occur, that the
    window holds."""
    values, counts_a = np.unique(window, return_counts=True)
    others, counts_b = np.unique(item, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return int(np.minimum(counts_a[i], counts_b[j]).sum()) / len(item)


class ItemIndex:
    """Benchmark items by length in words, with byte tables of their
    fingerprints."""

    def __init__(self, items: pd.DataFrame, size: int) -> None:
        self.groups: list[dict] = []
        texts = items["text"].tolist()
        words = split_words(texts)
        counts = np.bincount(words.row, minlength=len(texts))
        for length in np.unique(counts[counts > 0]):
            group = {"gram": min(size, int(length)), "width": max(1, int(length) - size + 1), "ids": [], "values": []}
            for i in np.flatnonzero(counts == length):
                hashes = words.hash[words.row == i]
                group["ids"].append(items["item_id"].iloc[i])
                group["values"].append(shingles(hashes, np.zeros(len(hashes), np.int64), group["gram"])[0])
            prints = np.concatenate([fingerprints(v, np.array([0]), np.array([len(v)])) for v in group["values"]])
            group["prints"], group["known"] = prints, distinct(np.concatenate(group["values"]))
            group["tables"] = [_BITS[:, prints[:, k]] <= RADIUS // 8 for k in range(8)]
            self.groups.append(group)
        self.known = {g: distinct(np.concatenate([x["known"] for x in self.groups if x["gram"] == g]))
                      for g in {x["gram"] for x in self.groups}}

    def find(self, texts: list[str | None], least: float) -> Iterator[tuple[int, object, float, int, int]]:
        """(text, item, similarity, first word, word after the last) of the
        best window for each text and item it holds."""
        words, best = split_words(texts), {}
        first_word = np.searchsorted(words.row, np.arange(len(texts)))
        for gram, known in self.known.items():
            values, row = shingles(words.hash, words.row, gram)
            hits = np.flatnonzero(_among(values, known))
            if not len(hits):
                continue
            row_start = np.searchsorted(row, np.arange(len(texts) + 1))
            for group in (g for g in self.groups if g["gram"] == gram):
                width, own = group["width"], hits[_among(values[hits], group["known"])]
                low = np.maximum(own - width + 1, row_start[row[own]])
                start = distinct((low[:, None] + np.arange(width)).clip(max=own[:, None]).ravel())
                last = np.maximum(row_start[row[start] + 1] - width, row_start[row[start]]) if len(start) else start
                start = distinct(np.minimum(start, last))
                for k in range(0, len(start), WINDOWS):
                    for at, item, share in self._match(group, values, row, row_start, start[k:k + WINDOWS]):
                        if share >= least and share > best.get((row[at], item), (0.0,))[0]:
                            word = int(at - row_start[row[at]])
                            most = int(np.searchsorted(words.row, row[at], "right") - first_word[row[at]])
                            best[row[at], item] = share, word, min(word + width + gram - 1, most)
        for (text, item), found in best.items():
            yield int(text), item, *found

    @staticmethod
    def _match(group: dict, values: np.ndarray, row: np.ndarray, row_start: np.ndarray, start: np.ndarray):
        end = np.minimum(start + group["width"], row_start[row[start] + 1])
        used = np.zeros(int(end.max() - start[0]) + 1, np.int64)
        np.add.at(used, start - start[0], 1)
        np.add.at(used, end - start[0], -1)
        at = np.flatnonzero(np.cumsum(used) > 0) + start[0]
        low = np.searchsorted(at, start)
        prints = fingerprints(values[at], low, low + end - start)
        near = np.zeros((len(start), len(group["ids"])), bool)
        for k, table in enumerate(group["tables"]):
            near |= table[prints[:, k]]
        window, item = np.nonzero(near)
        apart = np.bitwise_count(prints[window] ^ group["prints"][item]).sum(axis=1)
        for w, i in zip(window[apart <= RADIUS], item[apart <= RADIUS]):
            yield start[w], group["ids"][i], weighted_similarity(values[start[w]:end[w]], group["values"][i])


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = 5,
                      block_bytes: int = 16 << 20) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``,
    ``similarity`` (``least`` or more) and the words ``word_start`` to
    ``word_end`` (exclusive) of the best window.

    ``benchmark`` has ``item_id`` and ``text``.  It is sent to the tasks in
    blocks of about ``block_bytes`` of text; each block reads the documents
    once.  Letters A-Z count as a-z.  Items and documents without words match
    nothing; an item with fewer than ``size`` words is found as a whole.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    out = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex(block, size))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
                for low, high in runs(texts):
                    found = list(shared.value.find(texts[low:high], least))
                    if found:
                        row, item, share, start, end = zip(*found)
                        yield pd.DataFrame({"doc_id": ids[low:high][list(row)], "item_id": item, "similarity": share,
                                            "word_start": start, "word_end": end})

        part = documents.select("doc_id", "text").mapInPandas(
            search, "doc_id long, item_id long, similarity double, word_start long, word_end long")
        out = part if out is None else out.unionByName(part)
    return out

"""Find stretches of words that repeat periodically, and collapse them.

A run is a stretch in which words a fixed period apart are equal, over several
periods, and which no neighbouring word extends.  Texts are first compressed to a
grammar: the most frequent pairs of neighbouring symbols are replaced by new ones,
round after round, until each text is a single symbol.  Every run lies across the
middle of exactly one symbol that holds all of it.  So the runs across a symbol's
middle are searched for once, however often it occurs, and carried over to all its
places; what a neighbouring word extends there is part of a longer run, found at
another symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from billscope.llm.words import mix, runs as text_runs, split_words

#: Comparisons made at once; bounds memory in texts with many repeats.
AT_ONCE = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Symbols(NamedTuple):
    """Places of the grammar's symbols: name, first word, middle, end."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def compress(words: np.ndarray, text: np.ndarray) -> Symbols:
    """Pair up neighbouring symbols within each text until it is one symbol.

    In each round a pair is replaced where it is more frequent than the pairs it
    overlaps with.  Once hardly any pair repeats, all neighbours are paired."""
    name, start, end, used = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1), len(words)
    made = []
    while len(name) > 1 and (joined := text[1:] == text[:-1]).any():
        pairs, which, count = np.unique(name[:-1][joined] * (2 * len(words) + 1) + name[1:][joined],
                                        return_inverse=True, return_counts=True)
        rank = np.where(count > 1, (count.astype(np.uint64) << np.uint64(32)) | (mix(pairs.astype(np.uint64)) >> np.uint64(32)), 0)
        if 64 * np.count_nonzero(rank[which]) < len(name):
            rank = np.ones(len(pairs), np.uint64)
        order = np.zeros(len(name) + 1, np.uint64)
        order[1:-1][joined] = rank[which]
        # Equal neighbours are the same pair in a row, as in "a a a a": every other one is taken.
        first = np.flatnonzero(order[1:] != order[:-1]) + 1
        size = np.diff(np.append(first, len(order)))
        top = (order[first] > order[first - 1]) & (order[first] > np.append(order[first[1:]], 0))
        at = np.repeat(first, size)
        taken = np.flatnonzero(np.repeat(top, size) & ((np.arange(first[0], len(order)) - at) % 2 == 0)) + first[0] - 1
        pair = np.zeros(len(name), np.int64)
        pair[:-1][joined] = which
        chosen, new = np.unique(pair[taken], return_inverse=True)
        made.append((used + new, start[taken], end[taken], end[taken + 1]))
        name[taken], end[taken] = used + new, end[taken + 1]
        used += len(chosen)
        name, start, end, text = (np.delete(x, taken + 1) for x in (name, start, end, text))
    return Symbols(*map(np.concatenate, zip(*made))) if made else Symbols(*np.zeros((4, 0), np.int64))


class Lookup:
    """How far equal words go on from two places of one text.

    Level k names each string of 2^k words; strings that occur once in their text
    have negative names.  Levels end where nothing occurs twice."""

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.levels, n = [], len(words)
        left, right = text, words
        places = np.arange(n)
        while len(places):
            _, which, count = np.unique(left * (n + 1) + right, return_inverse=True, return_counts=True)
            names = -np.arange(1, n + 2)
            twice = count[which] > 1
            names[places[twice]] = which[twice]
            if not twice.any():
                break
            step = 1 << len(self.levels)
            self.levels.append(names)
            places = places[twice & (places + step < n)]
            places = places[(names[places + step] >= 0) & (text[places] == text[np.minimum(places + 2 * step, n) - 1])]
            left, right = names[places], names[places + step]

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on."""
        far = np.zeros_like(a)
        for k in range(len(self.levels) - 1, -1, -1):
            far += (self.levels[k][a + far] == self.levels[k][b + far]).astype(np.int64) << k
        return far

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words right before places ``a`` and ``b`` (``a < b``)."""
        far = np.zeros_like(a)
        for k in range(len(self.levels) - 1, -1, -1):
            at = a - far - (1 << k)
            far += ((at >= 0) & (self.levels[k][at] == self.levels[k][b - far - (1 << k)])).astype(np.int64) << k
        return far


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count n, its position n times, beside 0 to n - 1."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Sorted distinct rows."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)]]


def find_runs(words: np.ndarray, text: np.ndarray, least_words: int = 24, least_repeats: int = 3) -> np.ndarray:
    """Start, length and smallest period of all runs of ``least_words`` words and
    ``least_repeats`` periods or more, by start, then period.

    ``words`` holds small numbers for the words of some texts, one after another,
    and ``text`` the text of each, in ascending order."""
    none, lookup = np.zeros((0, 3), np.int64), Lookup(words, text)
    # A run repeats so many words a period later, and so one of two strings of 2^level words around any of them.
    level = (least_words * (least_repeats - 1) // least_repeats + 1).bit_length() - 2
    if len(lookup.levels) <= level:
        return none
    names, size, n = lookup.levels[level], 1 << level, len(words)
    hopeful = np.zeros(text[-1] + 1, bool)
    hopeful[text[names[:-1] >= 0]] = True
    held = np.flatnonzero(hopeful[text])
    symbols = Symbols(*compress(words[held], text[held]))
    long = symbols.end - symbols.start >= least_words
    order = np.flatnonzero(long)[np.argsort(symbols.name[long], kind="stable")]
    if not len(order):
        return none
    # Texts stand whole, so places within a symbol are a fixed distance from its start.
    start, middle, end = held[symbols.start[order]], held[symbols.middle[order]], held[symbols.end[order] - 1] + 1
    first = np.flatnonzero(np.diff(symbols.name[order], prepend=-1))
    places = np.diff(np.append(first, len(order)))

    twice = np.flatnonzero(names[:-1] >= 0)
    sorted_keys = np.sort(names[twice] * (n + 1) + twice)
    own, anchor = np.concatenate([np.stack([first, middle[first] - back]) for back in (1, size)], axis=1)
    fits = (anchor >= start[own]) & (anchor + size <= end[own])
    own, anchor = own[fits], anchor[fits]
    own, anchor = own[names[anchor] >= 0], anchor[names[anchor] >= 0]
    reach, base = (end[own] - start[own]) // least_repeats, names[anchor] * (n + 1)
    low = np.searchsorted(sorted_keys, base + np.maximum(start[own], anchor - reach))
    count = np.searchsorted(sorted_keys, base + np.minimum(end[own] - size, anchor + reach), "right") - low
    found, a = [], 0
    total = np.cumsum(count)
    while a < len(own):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + AT_ONCE, "right")))
        owner, k = _spread(count[a:b])
        other, at, me = sorted_keys[low[a:b][owner] + k] % (n + 1), anchor[a:b][owner], own[a:b][owner]
        other, at, me = (x[other != at] for x in (other, at, me))
        left, period = np.minimum(at, other), np.abs(at - other)
        begin = np.maximum(left - lookup.backward(left, left + period), start[me])
        stop = np.minimum(left + period + lookup.forward(left, left + period), end[me])
        good = (begin < middle[me]) & (stop > middle[me]) & (stop - begin >= np.maximum(least_words, least_repeats * period))
        found.append(_distinct(np.stack([me, begin, stop, period], axis=1)[good]))
        a = b
    found = _distinct(np.concatenate([np.zeros((0, 4), np.int64), *found]))
    # The same stretch also has all multiples of its period; the smallest comes first.
    found = found[np.append(True, (found[1:, :3] != found[:-1, :3]).any(axis=1))[:len(found)]]

    row, k = _spread(places[np.searchsorted(first, found[:, 0])])
    me, begin, stop, period = found[row].T
    shift = start[me + k] - start[me]
    begin, stop = begin + shift, stop + shift
    before, after = np.maximum(begin - 1, 0), np.minimum(stop, n - 1)
    whole = ((begin == 0) | (text[before] != text[begin]) | (words[before] != words[before + period])) \
        & ((stop == n) | (text[after] != text[begin]) | (words[after] != words[after - period]))
    out = np.stack([begin, stop - begin, period], axis=1)[whole]
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def collapse(texts: Sequence[str | None], least_words: int, least_repeats: int) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and its words without their repeats."""
    found, left = [[] for _ in texts], []
    split = split_words(texts, fold=False)
    _, words = np.unique(split.hash, return_inverse=True)
    runs = find_runs(words, split.row, least_words, least_repeats) if len(words) else np.zeros((0, 3), np.int64)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped[:-1]) == 0
    first = np.searchsorted(split.row, np.arange(len(texts) + 1))
    for start, length, period in runs.tolist():
        i = int(split.row[start])
        found[i].append({"start": start - int(first[i]), "length": length, "period": period})
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        if found[i]:
            own = [w for w, k in zip(own, kept[first[i]:first[i + 1]].tolist()) if k]
        left.append(b" ".join(own).decode())
    return found, left


def periodic_runs(documents: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` are structs of ``start`` (a word's number, from 0), ``length`` and
    ``period``, by start, then period.  ``collapsed`` is the text's words, joined by
    single spaces, without those that a run repeats: of each run its first period
    stays, unless another run repeats that.  Null, empty and blank texts have no runs
    and an empty ``collapsed``.  Every row is read on its own, whatever its id.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for low, high in text_runs(texts):
                found, left = collapse(texts[low:high], least_words, least_repeats)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], pa.array(found, pa.list_(RUN)), pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the one with most repeats (``start``,
    ``length``, ``period`` and thousandths of ``length / period``; the first on
    ties; null without runs), and SHA-256 digests of the list of runs and of the
    collapsed text."""
    def better(best: F.Column, run: F.Column) -> F.Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(documents).select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), F.aggregate(
        "runs", none, better).alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256")).select(
            "doc_id", "n_runs", "best.start", "best.length", "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            "runs_sha256", F.sha2("collapsed", 256).alias("collapsed_sha256"))

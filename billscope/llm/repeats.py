"""Remove passages that repeat earlier documents, byte for byte.

Each 50-byte string goes to the least hash among its 24-byte parts, its key.  Equal
strings have equal keys, and neighbours mostly share one, so a text becomes a row
of short overlapping contexts, about one for 14 bytes.  Blocks of documents ask
which keys occur in several documents, then send the contexts of those to the
tasks that own the keys.

There an enhanced suffix array (suffixes in order, with the common prefix of
neighbours) is scanned with a stack.  Every interval of suffixes with a common
prefix of 50 bytes or more is a node of the prefix tree; if different bytes stand
before its suffixes, the prefix is a maximal repeat, and the interval holds all its
occurrences.  Those in documents other than the first are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from billscope.llm.language_model import pack, unpack
from billscope.llm.words import _CODES, _powers, distinct, mix

#: Bytes of a repeat, and of the parts that its key is chosen from.
LENGTH, PART = 50, 24
#: Strings of one context; their marks fit in one number.
MOST = 64
#: Bytes of text handled at once, and documents of a block, about.
PIECE, BLOCK_DOCUMENTS = 1 << 20, 2_000


class Contexts(NamedTuple):
    """Runs of 50-byte strings with one key: the text and place where a run
    starts, its number of strings, its key, and an id of key and bytes."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    key: np.ndarray
    id: np.ndarray


def contexts(text: int, data: np.ndarray) -> Iterator[Contexts]:
    """Contexts of one text, a piece at a time."""
    for low in range(0, len(data) - LENGTH + 1, PIECE):
        piece = data[low:low + PIECE + LENGTH - 1]
        up, down = _powers(1 << 21)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * up[:len(piece)], out=total[1:])
        least = mix((total[PART:] - total[:-PART]) * down[:len(piece) - PART + 1])
        for step in (1, 2, 4, 8, LENGTH - PART + 1 - 16):
            least = np.minimum(least[:-step], least[step:])
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        strings = np.diff(np.append(start, len(least)))
        if strings.max() > MOST:
            start = np.concatenate([np.arange(s, s + n, MOST) for s, n in zip(start, strings)])
            strings = np.diff(np.append(start, len(least)))
        key = mix(least[start])  # least hashes are small; this spreads them over parts
        body = (total[start + strings + LENGTH - 1] - total[start]) * down[start]
        yield Contexts(np.full(len(start), text), start + low, strings, key, mix(body + key))


def block_contexts(texts: list[bytes]) -> Contexts:
    parts = [c for i, t in enumerate(texts) for c in contexts(i, np.frombuffer(t, np.uint8))]
    if not parts:
        return Contexts(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    return Contexts(*map(np.concatenate, zip(*parts)))


def suffix_array(data: np.ndarray, depth: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in the order of their first ``depth`` bytes, and
    the common prefix of each with the one before, up to ``depth - 1``."""
    n, ranks, size = len(data), [data.astype(np.int64)], 1
    while size < depth:
        after = np.zeros(n, np.int64)
        after[:max(0, n - size)] = ranks[-1][size:] + 1
        pair = ranks[-1] * (max(n, 256) + 2) + after
        order = np.argsort(pair)
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(pair[order[1:]] != pair[order[:-1]])
        ranks.append(rank)
        size *= 2
    common = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for k in range(len(ranks) - 2, -1, -1):
        i, j = a + common[1:], b + common[1:]
        inside = (i < n) & (j < n)
        same = inside & (ranks[k][np.minimum(i, n - 1)] == ranks[k][np.minimum(j, n - 1)])
        common[1:] += same << k
    return order, common


def maximal_repeats(texts: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Strings of ``least`` to 127 bytes that occur more than once in ``texts``
    and can't be extended to either side without losing an occurrence: length,
    and the text and place of every occurrence."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(sizes + 1) - sizes - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    order, common = suffix_array(data)
    text = np.searchsorted(first, order, "right") - 1
    place = order - first[text]
    # A common prefix ends with the text; text starts differ from all else on the left.
    common[1:] = np.minimum(common[1:], np.minimum((sizes[text] - place)[1:], (sizes[text] - place)[:-1]))
    before = np.where(place > 0, data[order - 1].astype(np.int64), -1 - text)
    high = np.flatnonzero(common >= least)
    for run in np.split(high, np.flatnonzero(np.diff(high) > 1) + 1) if len(high) else ():
        # Open intervals: common prefix, first suffix, the byte before all (None if they differ).
        stack: list[tuple[int, int, int | None]] = []
        left = int(before[run[0] - 1])
        for at, size in zip((*run.tolist(), int(run[-1]) + 1), (*common[run].tolist(), 0)):
            low, seen = at - 1, left
            while stack and stack[-1][0] > size:
                length, low, known = stack.pop()
                seen = known if known == seen else None
                if seen is None:
                    yield length, text[low:at], place[low:at]
            if size:
                if stack and stack[-1][0] == size:
                    _, low, known = stack.pop()
                    seen = known if known == seen else None
                stack.append((size, low, seen))
                left = int(before[at])


def _with_equals(texts: list[bytes]) -> np.ndarray:
    """Texts with a 50-byte string whose hash occurs again; others need no
    place in the suffix array."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    hashes = np.zeros(len(data), np.uint64)
    for low in range(0, len(data), PIECE):
        piece = data[low:low + PIECE + LENGTH - 1]
        up, down = _powers(1 << 21)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * up[:len(piece)], out=total[1:])
        n = max(0, len(piece) - LENGTH + 1)
        hashes[low:low + n] = (total[LENGTH:] - total[:-LENGTH])[:n] * down[:n]
    whole = np.ones(len(data), bool)
    for k in range(1, LENGTH):
        whole[ends - k] = False
    at = np.flatnonzero(whole)
    order = at[np.argsort(hashes[at])]
    same = hashes[order][1:] == hashes[order][:-1]
    again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    return distinct(np.searchsorted(ends, again, "right"))


def repeated_strings(texts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """For each context, a mark per 50-byte string that a context of an earlier
    document holds too, as the bits of a number."""
    marks = np.zeros(len(texts), np.uint64)
    held = _with_equals(texts)
    for length, text, place in maximal_repeats([texts[i] for i in held]) if len(held) else ():
        text = held[text]
        later = documents[text] > documents[text].min()
        bits = np.uint64((1 << (length - LENGTH + 1)) - 1)
        np.bitwise_or.at(marks, text[later], bits << place[later].astype(np.uint64))
    return marks


def _send(block: int, share: np.uint64, key: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows of ``columns`` for the part of each key; keys ascend."""
    to = (key // share).astype(np.int64)
    cuts = np.flatnonzero(np.diff(to, prepend=-1, append=-1)) if len(to) else np.zeros(1, np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield block, to[a], pack(key[a:b]), *[c[a:b] for c in columns]


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove from every text, read as UTF-8, each byte covered by a 50-byte
    string that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal runs
    of removed bytes: start, end) and ``kept_sha256`` of the bytes left.
    Strings are judged on the input and don't cross documents.  Null and empty
    texts have no bytes.  An empty table gives an empty result.
    """
    blocks = 1 + documents.count() // BLOCK_DOCUMENTS
    share = np.uint64((1 << 64) // (blocks + 1) + 1)
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def ask_keys(block: pd.DataFrame) -> pd.DataFrame:
        found = block_contexts(block["text"].tolist())
        order = np.lexsort((found.text, found.key))
        key, text = found.key[order], found.text[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        several = text[first] != text[np.append(first[1:], len(key)) - 1] if len(key) else np.zeros(0, bool)
        rows = [(b, p, k, h.tobytes()) for b, p, k, h in _send(int(block["block"].iloc[0]), share, key[first], 1 + several.astype(np.uint8))]
        return pd.DataFrame(rows, columns=["block", "part", "asked", "holders"])

    def shared_keys(part: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack(x, np.uint64) for x in part["asked"]]
        known, at = np.unique(np.concatenate(asked), return_inverse=True)
        holders = np.bincount(at, np.concatenate([np.frombuffer(x, np.uint8) for x in part["holders"]]))
        cuts = np.cumsum([0, *map(len, asked)])
        return pd.DataFrame({"block": part["block"], "shared": [
            pack(a[holders[at[i:j]] > 1]) for a, i, j in zip(asked, cuts[:-1], cuts[1:])]})

    def send_contexts(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "part", "ids", "documents", "strings", "bytes"]
        if not len(answers):
            return pd.DataFrame([], columns=columns)
        block = block.sort_values("doc_id")
        texts, ids = block["text"].tolist(), block["doc_id"].to_numpy()
        found = block_contexts(texts)
        shared = np.sort(np.concatenate([unpack(x, np.uint64) for x in answers["shared"]]))
        held = np.flatnonzero(_among(found.key, shared))
        # Of equal contexts only the first document's is sent: it alone can be the first of all.
        order = held[np.lexsort((found.text[held], found.id[held], found.key[held]))]
        order = order[np.append(True, found.id[order][1:] != found.id[order][:-1])[:len(order)]]
        bodies = np.array([texts[t][s:s + n + LENGTH - 1] for t, s, n in zip(
            found.text[order], found.start[order], found.strings[order])], object)
        rows = [(b, p, pack(i), pack(d), n.astype(np.uint8).tobytes(),
                 pa.compress(b"".join(x), "zstd", asbytes=True)) for b, p, _, i, d, n, x in _send(
            int(block["block"].iloc[0]), share, found.key[order], found.id[order], ids[found.text[order]], found.strings[order], bodies)]
        return pd.DataFrame(rows, columns=columns)

    def find_repeats(part: pd.DataFrame) -> pd.DataFrame:
        ids = [unpack(x, np.uint64) for x in part["ids"]]
        every, documents = np.concatenate(ids), np.concatenate([unpack(x, np.int64) for x in part["documents"]])
        sizes = np.concatenate([np.frombuffer(x, np.uint8) for x in part["strings"]]).astype(np.int64)
        ends = np.cumsum(sizes + LENGTH - 1)
        counts = [int(np.frombuffer(x, np.uint8).sum(dtype=np.int64)) + len(x) * (LENGTH - 1) for x in part["strings"]]
        data = b"".join(pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(part["bytes"], counts))
        order = np.lexsort((documents, every))
        first = order[np.append(True, every[order][1:] != every[order][:-1])]
        first_of = first[np.searchsorted(every[first], every)]
        marks = np.zeros(len(every), np.uint64)
        marks[first] = repeated_strings([data[e - n - LENGTH + 1:e] for e, n in zip(ends[first], sizes[first])], documents[first])
        later = documents > documents[first_of]
        marks[later] = ~np.uint64(0)
        cuts = np.cumsum([0, *map(len, ids)])
        return pd.DataFrame({"block": part["block"], "ids": part["ids"],
                             "marks": [pack(marks[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]})

    def remove(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id")
        texts = block["text"].tolist()
        known = np.concatenate([np.zeros(0, np.uint64), *[unpack(x, np.uint64) for x in answers["ids"]]])
        marks = np.concatenate([np.zeros(0, np.uint64), *[unpack(x, np.uint64) for x in answers["marks"]]])
        order = np.argsort(known)
        known, marks = known[order], marks[order]
        first_text: dict[int, int] = {}
        rows = []
        for i, text in enumerate(texts):
            gone = np.zeros(len(text) + 1, np.int32)
            for c in contexts(i, np.frombuffer(text, np.uint8)):
                held = np.flatnonzero(_among(c.id, known))
                for s, n, name, m in zip(c.start[held].tolist(), c.strings[held].tolist(), c.id[held].tolist(),
                                         marks[np.searchsorted(known, c.id[held])].tolist()):
                    m = (1 << n) - 1 & (m if first_text.setdefault(name, i) == i else -1)
                    if m == (1 << n) - 1:
                        gone[s] += 1
                        gone[s + n + LENGTH - 1] -= 1
                    elif m:
                        for k in range(n):
                            if m >> k & 1:
                                gone[s + k] += 1
                                gone[s + k + LENGTH] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
            kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
            rows.append((block["doc_id"].iloc[i], len(text), len(text) - len(kept),
                         [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256"])

    by_block = own.groupBy("block")
    shared = by_block.applyInPandas(ask_keys, "block long, part long, asked binary, holders binary") \
        .groupBy("part").applyInPandas(shared_keys, "block long, shared binary")
    sent = by_block.cogroup(shared.groupBy("block")).applyInPandas(
        send_contexts, "block long, part long, ids binary, documents binary, strings binary, bytes binary")
    marked = sent.groupBy("part").applyInPandas(find_repeats, "block long, ids binary, marks binary")
    return by_block.cogroup(marked.groupBy("block")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept_sha256 string")


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)

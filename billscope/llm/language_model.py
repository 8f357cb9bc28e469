"""Score texts with a backoff n-gram model held as a weighted automaton.

States are word histories seen in training.  A state has an arc for every word
seen after it, weighted with the smoothed log-probability, and a failure arc to
the history without its first word, weighted with the log of the mass kept for
unseen words.  A text is read once from left to right: take the arc for the next
word if there is one, else follow failure arcs and add up their weights.

Probabilities are smoothed towards the next shorter history:
``p(w|h) = (count(hw) + strength * p(w|shorter h)) / (count(h) + strength)``, and
at last ``p(w) = (count(w) + 0.5) / (tokens + 0.5 * (vocabulary + 1))``.

The model grows with the corpus and is never held whole.  Documents are dealt into
blocks.  Each block sends its distinct n-grams, with their training counts, to the
tasks that add them up; these answer with the totals, in the order asked, and the
block builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

from billscope.llm.words import distinct, mix, split_words

#: Words of a text end with this token.
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of text in a block, about.
BLOCK_BYTES = 12 << 20
#: Bits of an n-gram's hash.  Among 10^13 distinct n-grams, one in 7,000 unseen ones
#: is taken for a seen one.
HASH_BITS = 56


def pack(values: np.ndarray) -> bytes:
    """Bytes by significance, which packs sorted or small numbers well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().reshape(-1).view(kind)


def squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(pack(values), 1)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    return unpack(zstandard.decompress(data), kind)


def squeeze_sorted(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values, prepend=np.uint64(0)))


def unsqueeze_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint64))


def ngrams(texts: list[str | None], order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text of every token and, for 1 to ``order`` tokens, the hash of the
    n-gram that ends there; 0 where the text has too few tokens before.  Hashes
    of single tokens are odd, others even."""
    words = split_words(texts)
    ends = np.searchsorted(words.row, np.arange(len(texts)), "right")
    token = np.insert(words.hash, ends, END)
    row = np.insert(words.row, ends, np.arange(len(texts)))
    one, spare = np.uint64(1), np.uint64(64 - HASH_BITS)
    grams = [token >> spare | one]
    for n in range(2, order + 1):
        longer = np.zeros_like(token)
        same = row[n - 1:] == row[:len(row) - n + 1]
        before = grams[-1][:-1][n - 2:]
        longer[n - 1:][same] = mix(before[same] * np.uint64(0x9E3779B97F4A7C15) + token[n - 1:][same]) >> spare & ~one
        grams.append(longer)
    return row, grams


class BackoffAutomaton:
    """The states and arcs that some texts can reach: ``known`` n-gram hashes,
    sorted, with their training ``counts``."""

    def __init__(self, known: np.ndarray, counts: np.ndarray, tokens: int, vocabulary: int, strength: float) -> None:
        self.known, self.counts, self.strength = known, counts, strength
        self.mass = tokens + 0.5 * (vocabulary + 1)

    def count(self, grams: np.ndarray) -> np.ndarray:
        order, found = np.argsort(grams), np.empty(len(grams), self.counts.dtype)
        # Looked up in order, which is many times faster.
        found[order] = self.counts[np.searchsorted(self.known, grams[order]).clip(max=len(self.known) - 1)]
        return np.where(grams == 0, 0, found)

    def read(self, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training count, base and model log10 probability of every token.

        The state before a token is the longest history with arcs; as it
        depends on the last tokens only, all steps of the traversal are taken
        together, one history length after the other."""
        counts = [self.count(g) for g in grams]
        base = np.log10((counts[0] + 0.5) / self.mass)
        total = base.copy()
        for n in range(1, len(grams)):
            history = np.append(0, counts[n - 1][:-1]) * (grams[n] != 0)
            arc, fails = counts[n] > 0, (counts[n] == 0) & (history > 0)
            total[fails] += np.log10(self.strength / (history[fails] + self.strength))
            total[arc] = np.log10((counts[n][arc] + self.strength * 10.0 ** total[arc]) / (history[arc] + self.strength))
        return counts[0], base, total


def language_model_scores(documents: DataFrame, order: int = 2, strength: float = 20.0) -> DataFrame:
    """Score every document with a model of those not held out.

    ``held_out``: the CRC-32 of the id as text leaves 1 when divided by 5.
    ``n_tokens``: words (A-Z as a-z) and one end; ``n_known``: those seen in
    training; ``train_tokens``: tokens of all training texts; ``base_score`` and
    ``score``: log10 probability by single tokens and by the model.  A null or
    empty text is just its end.  An empty table gives an empty result.
    """
    size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    own = documents.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    share = np.uint64((1 << HASH_BITS) // blocks + 1)

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id")
        row, grams = ngrams(block["text"].tolist(), order)
        learnt = ~block["held_out"].to_numpy()[row]
        asked = distinct(np.concatenate(grams))
        asked = asked[asked > 0]
        counts = np.zeros(len(asked), np.int32)
        for g in grams:
            found, times = np.unique(g[learnt & (g > 0)], return_counts=True)
            counts[np.searchsorted(asked, found)] += times.astype(np.int32)
        to = (asked // share).astype(np.int64)
        cuts = np.flatnonzero(np.diff(to, prepend=-1, append=-1)) if len(to) else np.zeros(1, int)
        return pd.DataFrame([(block["block"].iloc[0], to[a], squeeze_sorted(asked[a:b]), squeeze(counts[a:b]))
                             for a, b in zip(cuts[:-1], cuts[1:])], columns=["block", "part", "asked", "counts"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        asked = [unsqueeze_sorted(x) for x in part["asked"]]
        known = distinct(np.concatenate(asked))
        places, totals = [np.searchsorted(known, x) for x in asked], np.zeros(len(known), np.int64)
        for at, counts in zip(places, part["counts"]):
            totals[at] += unsqueeze(counts, np.int32)
        return part[["block", "part"]].assign(totals=[squeeze(totals[at]) for at in places])

    def census(part: pd.DataFrame) -> pd.DataFrame:
        seen, tokens = [], 0
        for asked, counts in zip(part["asked"], part["counts"]):
            asked, counts = unsqueeze_sorted(asked), unsqueeze(counts, np.int32)
            single = (counts > 0) & ((asked & np.uint64(1)) == 1)
            seen.append(asked[single])
            tokens += int(counts[single].sum(dtype=np.int64))
        return pd.DataFrame({"tokens": [tokens], "vocabulary": [len(distinct(np.concatenate(seen)))]})

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("doc_id")
        row, grams = ngrams(block["text"].tolist(), order)
        asked = distinct(np.concatenate(grams))
        totals = np.concatenate([unsqueeze(x, np.int64) for x in answers.sort_values("part")["totals"]])
        tokens, vocabulary = int(answers["all_tokens"].iloc[0]), int(answers["all_vocabulary"].iloc[0])
        counts, base, full = BackoffAutomaton(asked[asked > 0], totals, tokens, vocabulary, strength).read(grams)
        n = len(block)
        return pd.DataFrame({
            "doc_id": block["doc_id"], "held_out": block["held_out"], "n_tokens": np.bincount(row, minlength=n),
            "n_known": np.bincount(row[counts > 0], minlength=n), "train_tokens": tokens,
            "base_score": np.bincount(row, base, n), "score": np.bincount(row, full, n)})

    asks = own.groupBy("block").applyInPandas(ask, "block long, part long, asked binary, counts binary").groupBy("part")
    sums = asks.applyInPandas(census, "tokens long, vocabulary long").agg(
        F.sum("tokens").alias("all_tokens"), F.sum("vocabulary").alias("all_vocabulary"))
    answers = asks.applyInPandas(answer, "block long, part long, totals binary").crossJoin(F.broadcast(sums))  # one row
    return own.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
